"""Operators that turn raw web text into training data for language models.

Cleaning: ``url_filter``, ``toxicity``, ``decontamination``. Deduplication: ``exact_dedup``,
``near_dedup``, ``passage_dedup``. Output: ``token_counts``, ``packing``, ``sharding``, ``warc``.
``queries`` applies each operator to a directory of tables.

Document operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Each
operator documents how it handles ties and duplicate rows. The following rules apply to all of them:

- Null text is treated as empty, and text is never truncated.
- Empty input produces an empty result with the same output schema.
- Other columns are never read, regardless of their names. Operators that pass rows through
  overwrite any existing columns with the same names as the columns they add.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
