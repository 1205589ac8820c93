"""Operators for preparing text corpora for language-model training.

Every operator takes a DataFrame of documents (a `doc_id` and a `text` column,
whatever else it carries) and returns DataFrames. corpus_pipeline.py, at the top
of the repository, chains five of them; queries.py applies each to a whole table.

  mixing.py       copies of documents so that sources reach target word shares
  quality.py      quality rules: divergence from per-language references
  merkle.py       document fingerprints as trees of paragraph hashes
  lines.py        removal of lines already seen in an earlier document
  language.py     language identification with character language models
  simhash.py      groups of near-duplicate documents
  packing.py      training sequences of power-of-two lengths
  classifier.py   a trained quality score
  passages.py     removal of passages that occur more than once
  token_files.py  token ids in compact files
  infill.py       texts rearranged for filling gaps in the middle
  whitening.py    leading principal components of embeddings, with variance 1
  token_counts.py numbers of tokens without token ids
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to Python workers by value, so executors need
# no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
