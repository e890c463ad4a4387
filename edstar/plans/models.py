"""The warehouse's model graph over one input folder.

Each property is a DataFrame built from the ones before it. Models that
several branches read are checkpointed once, so a mart's plan scans the
stored rows rather than re-reading and re-staging the raw extracts per
branch; the rest stays lazy, so Catalyst prunes and pushes down across it.
``ed_warehouse_build`` publishes every model as a table instead.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from edstar.operators import marts, staging, warehouse
from edstar.settings import Settings
from edstar.sources.tables import Sources, reliable_checkpoint


class EdModels:
    """Models over one input folder.

    With ``share=True`` the models several branches read (the three staged
    tables, clean encounters and legacy-only encounters) are checkpointed when
    first used, so a mart scans each raw extract once instead of once per branch.
    """

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings | None = None,
                 legacy_end_from: str = "stop", share: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings or Settings()
        self.src = Sources(spark, data_dir)
        self.legacy_end_from = legacy_end_from
        self.share = share

    def _shared(self, df: DataFrame) -> DataFrame:
        return reliable_checkpoint(df) if self.share else df

    def use(self, name: str, df: DataFrame) -> None:
        """Make model ``name`` read ``df`` (for example its published table) from now on."""
        if not isinstance(getattr(type(self), name, None), cached_property):
            raise AttributeError(f"no model named {name!r}")
        self.__dict__[name] = df

    # staging
    @cached_property
    def stg_patients(self) -> DataFrame:
        return staging.stage_patients(self.src.patients, self.settings.sentinel_address)

    @cached_property
    def stg_encounters_ed(self) -> DataFrame:
        s = self.settings
        return self._shared(staging.stage_encounters(self.src.encounters, s.as_of, s.ed_classes, s.max_stay_days))

    @cached_property
    def stg_encounters_ed_schema_change(self) -> DataFrame:
        s = self.settings
        return self._shared(staging.stage_legacy_encounters(
            self.src.encounters_schema_change_batch, s.as_of, s.ed_classes, s.max_stay_days, self.legacy_end_from))

    @cached_property
    def stg_conditions(self) -> DataFrame:
        return self._shared(staging.stage_conditions(self.src.conditions, self.settings.as_of))

    @cached_property
    def stg_medications(self) -> DataFrame:
        return staging.stage_medications(self.src.medications, self.settings.as_of)

    # intermediate
    @cached_property
    def int_encounters_ed(self) -> DataFrame:
        return self._shared(warehouse.clean_encounters(self.stg_encounters_ed))

    @cached_property
    def int_encounters_ed_distinct_schema_change(self) -> DataFrame:
        return self._shared(warehouse.legacy_only_encounters(self.stg_encounters_ed_schema_change, self.int_encounters_ed))

    @cached_property
    def int_conditions_from_encounters_ed(self) -> DataFrame:
        return warehouse.presenting_conditions(self.stg_conditions, self.int_encounters_ed,
                                               self.int_encounters_ed_distinct_schema_change)

    @cached_property
    def int_encounters_ed_dqflagged(self) -> DataFrame:
        return warehouse.quarantine_encounters(self.stg_encounters_ed, self.stg_encounters_ed_schema_change)

    @cached_property
    def int_patients_dqflagged(self) -> DataFrame:
        return warehouse.flagged_rows(self.stg_patients)

    @cached_property
    def int_conditions_dqflagged(self) -> DataFrame:
        return warehouse.flagged_rows(self.stg_conditions)

    # star schema
    @cached_property
    def code_vocabulary(self) -> DataFrame:
        return warehouse.code_vocabulary(self.stg_conditions, self.stg_encounters_ed,
                                         self.stg_encounters_ed_schema_change)

    @cached_property
    def dim_conditions_all(self) -> DataFrame:
        return warehouse.condition_dimension(self.code_vocabulary, self.settings.as_of)

    @cached_property
    def dim_patients(self) -> DataFrame:
        return warehouse.patient_dimension(self.stg_patients, self.settings.as_of, self.settings.sentinel_address)

    @cached_property
    def fct_encounters_ed_all(self) -> DataFrame:
        return warehouse.encounter_fact(self.int_encounters_ed, self.int_encounters_ed_distinct_schema_change,
                                        self.settings.as_of)

    @cached_property
    def fct_encounter_condition_relation(self) -> DataFrame:
        return warehouse.encounter_condition_bridge(self.int_conditions_from_encounters_ed,
                                                    self.int_encounters_ed,
                                                    self.int_encounters_ed_distinct_schema_change,
                                                    self.settings.as_of)

    @cached_property
    def labelled_encounters(self) -> DataFrame:
        return warehouse.labelled_encounters(self.fct_encounters_ed_all, self.fct_encounter_condition_relation,
                                             self.dim_conditions_all)

    # marts
    @cached_property
    def mart_avg_los_ed_per_pc(self) -> DataFrame:
        return marts.avg_los_by_condition(self.labelled_encounters)

    @cached_property
    def mart_12m_frequent_ed_attenders(self) -> DataFrame:
        s = self.settings
        return marts.frequent_attenders(self.fct_encounters_ed_all, self.dim_patients, s.as_of,
                                        s.window_months, s.min_visits)

    @cached_property
    def meta_audit_snapshot(self) -> DataFrame:
        return warehouse.audit_snapshot(self.stg_conditions, self.stg_encounters_ed,
                                        self.stg_encounters_ed_schema_change)
