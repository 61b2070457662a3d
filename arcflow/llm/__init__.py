"""Training-data preparation: deduplication, filtering, extraction, formatting and packing.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to whole tables with production parameters.
"""
