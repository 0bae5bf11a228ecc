"""Operators that turn a text corpus into training data for language models.

| Module            | Purpose                               | Method                             |
| ----------------- | ------------------------------------- | ---------------------------------- |
| `language_id`     | Identify each text's language         | TF-IDF regression trained by FTRL  |
| `quality_rules`   | Filter low-quality text, with reasons | Rule bitmask and policies          |
| `importance`      | Select texts that resemble a target   | Importance resampling              |
| `near_duplicates` | Cluster exact and near duplicates     | Circulant MinHash, exact Jaccard   |
| `decontamination` | Find benchmark items inside texts     | SimHash windows, Hamming index     |
| `secret_scan`     | Find and redact credentials           | Patterns and randomness tests      |
| `token_counts`    | Count tokens                          | Unigram scores shared in a trie    |
| `token_files`     | Store token ids compactly             | Simple-8b                          |
| `packing`         | Pack sequences into training windows  | Sum-of-squares online packing      |
| `warc`            | Write and read web archives           | Records as tables of chunks        |

`queries` applies each of them to a folder of corpus tables. An operator reads only its required
columns, so extra columns never affect the result, regardless of their names.

The rest of meterloom does not depend on this package. Its task code is pickled by value, so
executors need its third-party libraries, but neither meterloom nor the vocabulary files.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
