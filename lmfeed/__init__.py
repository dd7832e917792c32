"""Spark data pipelines for training causal language models.

``sources``    readers for corpora and run records, and safe table writes
``functions``  column expressions: encoding, padding, masking, JSON
``operators``  DataFrame transformations and reports
``plans``      end-to-end jobs that read, transform and write
``streaming``  streaming jobs for live runs and corpus changes
``models``     models fitted on the prepared corpus and on run records
``queries``    predefined queries that apply the above to a directory of tables
"""

from lmfeed.settings import RunSettings
from lmfeed.vocabulary import Vocabulary

__all__ = ["RunSettings", "Vocabulary"]
