"""Run each job from a dataset folder into a new warehouse and return its results."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import CUTOFF, LOAD_TIME
from tallyhouse.functions.amounts import money_sum
from tallyhouse.ingest.history import with_item_seq
from tallyhouse.ingest.load import DatabaseStaging, DatabaseTable, load_table
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.backfill import backfill
from tallyhouse.plans.catalog import Catalog
from tallyhouse.schemas import HISTORY_TABLES, LOADED_AT, SOURCE_SCHEMAS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.scratch import create_local_df
from tallyhouse.sources.tables import Warehouse
from tallyhouse.warehouse.marts import build_star_schema
from tallyhouse.warehouse.staging import build_clean_views

log = logging.getLogger(__name__)
