"""Text corpus preparation for language-model training.

| Module      | Operator                                                             |
| ----------- | -------------------------------------------------------------------- |
| `language`  | Language identification by sparse logistic regression                |
| `quality`   | Line and document quality by a conditional random field              |
| `backoff`   | Stupid-backoff language-model scores                                 |
| `jaccard`   | Near-duplicate join by a blocked sparse matrix product               |
| `repeats`   | Removal of repeated passages by merged Burrows-Wheeler transforms    |
| `syncmers`  | Fingerprinting with closed syncmers                                  |
| `kd_search` | Exact top-k vector search with a KD-tree per shard                   |
| `mixing`    | Mixing sources to target weights by hash thresholds                  |
| `sharding`  | Shuffling a corpus into shards of equal row counts                   |
| `packing`   | Packing tokenized documents into training sequences                  |

Unless otherwise documented, documents are rows with an integer `doc_id` and a string `text`.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
