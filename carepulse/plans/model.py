"""The visit model: input tables plus the derived cleaned and capacity tables.

A ``VisitModel`` is built lazily from a folder of input tables; each derived
frame is a lazy plan built once per model, so a job that needs the cleaned
visits several times shares one plan (and, when persisted, one computation).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carepulse.operators import capacity as capacity_ops
from carepulse.operators import cleaning
from carepulse.operators.lookup import grown_table
from carepulse.session import checkpointed
from carepulse.sources import read_table


class VisitModel:
    """Raw inputs and derived tables of one model instance."""

    def __init__(
        self,
        spark: SparkSession,
        raw_visits: DataFrame,
        members: DataFrame,
        services: DataFrame,
        staff: DataFrame | None = None,
        access_grid: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.raw_visits = raw_visits
        self.members = members
        self.services = services
        self._staff = staff
        self._access_grid = access_grid

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "VisitModel":
        """Model over the input tables stored in ``folder`` (one Parquet table per name)."""
        return cls(
            spark,
            raw_visits=read_table(spark, folder, "visit_records"),
            members=grown_table(read_table(spark, folder, "members")),
            services=read_table(spark, folder, "service_catalog"),
            staff=read_table(spark, folder, "care_staff"),
            access_grid=read_table(spark, folder, "access_grid"),
        )

    @property
    def staff(self) -> DataFrame:
        if self._staff is None:
            raise ValueError("this model was built without the staff roster")
        return self._staff

    @property
    def access_grid(self) -> DataFrame:
        if self._access_grid is None:
            raise ValueError("this model was built without the access grid")
        return self._access_grid

    @cached_property
    def audited(self) -> DataFrame:
        """Every raw row with its removal reason and corrected values."""
        return cleaning.audit_visits(self.raw_visits, self.members, self.services)

    @cached_property
    def cleaned(self) -> DataFrame:
        """The cleaned visit table."""
        return cleaning.cleaned_from_audit(self.audited)

    @cached_property
    def capacity(self) -> DataFrame:
        """The service-month capacity table over the cleaned visits."""
        return capacity_ops.capacity_utilization(self.cleaned, self.services)

    def shared(self) -> "VisitModel":
        """This model with the cleaned visits computed once, for jobs that
        aggregate them several ways."""
        return self.with_tables(checkpointed(self.cleaned))

    def audited_once(self) -> "VisitModel":
        """This model with the audited rows computed once, for jobs that read them beside the cleaned visits."""
        audited = checkpointed(self.audited)
        model = self.with_tables(cleaning.cleaned_from_audit(audited))
        model.__dict__["audited"] = audited
        return model

    def with_tables(self, cleaned: DataFrame, capacity: DataFrame | None = None) -> "VisitModel":
        """Same inputs, but derived tables taken from already materialised frames."""
        model = VisitModel(
            self.spark, self.raw_visits, self.members, self.services, self._staff, self._access_grid
        )
        model.__dict__["cleaned"] = cleaned
        model.__dict__["capacity"] = (
            capacity if capacity is not None else capacity_ops.capacity_utilization(cleaned, self.services)
        )
        return model
