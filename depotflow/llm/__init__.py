"""Operators that prepare a text corpus for training language models.

``language``         language identification
``repetition``       rule-based filters for repetitive text
``perplexity``       quality filtering based on the ``kneser_ney`` language model
``secrets``          credential detection and masking
``token_files``      flat token files and their document lengths
``jaccard``          near-duplicate clustering
``decontamination``  detection of benchmark items leaked into documents
``substring_dedup``  removal of passages duplicated from an earlier document
``packing``          packing of documents into training sequences
``licenses``         license resolution for each file in a directory tree
``queries``          entry points that run these operators on a directory of tables

No other ``depotflow`` package imports this one.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
