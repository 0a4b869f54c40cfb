"""Text preprocessing for language model training: filtering, deduplication, counting and packing.

The operators take DataFrames with the columns `doc_id` and `text`, or `url` and `html` for pages,
or `vec_id` and `embedding` for vectors. They all follow these conventions:

- Null text is treated as an empty string, and an empty input produces an empty result.
- Documents are keyed by `doc_id` and text together, so ids may be null or duplicated.
- An operator that adds columns overwrites any with the same name and leaves the rest unchanged.
- Intermediate results are written to the session's shared folder, so they survive executor loss.
"""
