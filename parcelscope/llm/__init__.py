"""Text corpus preparation for LLM training. Nothing else in the library imports this package.

| Step | Module |
|---|---|
| Write and read web archives | `warc_writer`, `warc_reader` |
| Allow or block URLs | `url_filter` |
| Identify languages | `language` |
| Cluster near-duplicates | `minhash`, `embedding_dedup` |
| Detect benchmark contamination | `decontamination` |
| Score toxicity | `toxicity` |
| Replace PII | `pii` |
| Format conversations | `reply_trees`, `chat_template` |
| Pack training sequences | `packing` |

Each operator reads only the columns listed in its docstring, so extra columns may have any name.
IDs are integers. `queries` applies each operator to a folder of tables.
"""
