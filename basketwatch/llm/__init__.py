"""Operators that prepare a text corpus for training language models.

``language``         nearest-centroid language identification
``jaccard``          near-duplicate detection with an exact Jaccard join on word shingles
``repeats``          repeated-passage detection with suffix arrays
``decontamination``  benchmark contamination detection with a suffix automaton
``pii``              PII detection using patterns, checksums and context
``fingerprints``     Order MinHash signatures
``token_counts``     BPE token counting
``bpe``              byte-level BPE encoding and decoding
``sharding``         weighted rendezvous hashing
``warc``             dictionary-compressed web archives
``vector_search``    exact top-k search with pivot-table pruning
``conversations``    minimum-cost repair of conversation structure with iterative-deepening A*
``spelling``         spelling variant lookup with a bit-sliced position index
``queries``          runnable jobs that apply the operators to stored tables

The operators modify two session configs. ``spark.sql.execution.arrow.maxBytesPerBatch`` is set to 4 MB unless
already configured, and is not restored because results are evaluated lazily.
``spark.sql.classic.shuffleDependency.fileCleanup.enabled`` is enabled while an intermediate table is being written.
To isolate other jobs and threads from both, read the operators' input in a separate session: ``spark.newSession()``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
