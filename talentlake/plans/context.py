"""Lazy access to the layers built from one folder of input tables.

A job reads its inputs from a folder of Parquet tables (bronze history,
landed envelopes, crawl responses, skill dictionary, user profiles) and
derives silver and the skill tags as lazy plans, so each job's single action
lets Catalyst prune what it does not need (a count of tagged vacancies, for
instance, never runs the matcher).
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from talentlake.config import fresh_workspace, work_root
from talentlake.operators import silver as S
from talentlake.operators import tagging
from talentlake.plans.layout import Layout
from talentlake.schemas import SILVER_COLUMNS
from talentlake.sources import tables
from talentlake.sources.dictionary import load_dictionary


class Inputs:
    """The tables of ``folder`` and the layers derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.folder, name)

    @cached_property
    def bronze(self) -> DataFrame:
        return self.table(tables.BRONZE)

    @cached_property
    def envelopes(self) -> DataFrame:
        return self.table(tables.ENVELOPES)

    @cached_property
    def terms(self) -> DataFrame:
        return self.table(tables.SKILL_TERMS)

    @cached_property
    def dictionary(self) -> DataFrame:
        return load_dictionary(self.terms)

    @cached_property
    def profiles(self) -> DataFrame:
        return self.table(tables.USER_PROFILES)

    @cached_property
    def silver(self) -> DataFrame:
        """Silver of a full refresh over the bronze history."""
        return S.refresh_full(self.bronze)

    def tagged(self, silver: DataFrame | None = None, with_parts: bool = False) -> DataFrame:
        """Every silver vacancy with its ``skills`` and all silver columns."""
        base = self.silver if silver is None else silver
        keep = [c for c in SILVER_COLUMNS if c != "vacancy_id"]
        return tagging.tag(base, self.dictionary, keep=keep, with_parts=with_parts)

    @cached_property
    def layout(self) -> Layout:
        """The fixed place of the tables that jobs over this folder replace."""
        source = hashlib.md5(self.folder.rstrip("/").encode()).hexdigest()[:12]
        return Layout(f"{work_root(self.spark)}/tables-{source}")

    def workspace(self, label: str) -> str:
        """A fresh folder for the tables this run writes."""
        return fresh_workspace(self.spark, label)
