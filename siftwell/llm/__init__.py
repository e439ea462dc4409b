"""Operators that turn a raw corpus into training data for language models.

| Module            | Description                                                              |
| ----------------- | ------------------------------------------------------------------------ |
| `language`        | Identifies languages with error-correcting output codes                  |
| `repetition`      | Measures repeated n-grams and lines, and applies quality rules to them   |
| `quality`         | Scores quality with calibrated kernel ridge regression                   |
| `warc`            | Writes and reads web archives as tables of payload chunks                |
| `mixing`          | Mixes sources to target weights in fixed-length blocks                   |
| `chat`            | Applies a chat template to conversations, with round-trip validation     |
| `sharding`        | Shuffles rows deterministically into equal-sized shards                  |
| `jaccard`         | Joins documents by the Jaccard similarity of their shingles              |
| `decontamination` | Detects documents contaminated with benchmark items                      |
| `language_model`  | Trains a causal self-attention model and scores texts with it            |
| `periodic`        | Detects and collapses periodic word sequences using block convolution    |
| `spelling`        | Maps misspellings to frequent words using a bidirectional FM-index       |
| `simhash`         | Finds near duplicates by bit-sliced comparison of SimHash fingerprints   |

`jobs` applies them to a directory of tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
