"""Quality rules, classification and routing of surviving sales.

Critical rules reject a sale; the first one that fires, in declaration order,
is its rejection reason. Alert rules flag an accepted sale for review. Each rule
is a (name, Column) pair, so new rules are one line.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.schemas import ALERT_FLAGS, CURATED_COLUMNS, REJECTED_COLUMNS

# Reported totals may differ from the recomputed ones by this much (compared in double).
TOLERANCE = 0.01


@dataclass(frozen=True)
class RunStamp:
    """The run time stamped on every output row, and the run id derived from it."""

    at: datetime

    @property
    def run_id(self) -> str:
        return self.at.astimezone(timezone.utc).strftime("%Y%m%d_%H%M%S")

    @property
    def epoch_micros(self) -> int:
        delta = self.at.astimezone(timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc)
        return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds

    def processed_at(self) -> Column:
        return F.timestamp_micros(F.lit(self.epoch_micros))

    @staticmethod
    def of(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> "RunStamp":
        return RunStamp(datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc))


def _non_positive(c: str) -> Column:
    return F.coalesce(F.col(c) <= 0, F.lit(True))


def critical_rules() -> list[tuple[str, Column]]:
    """Rules that reject a sale, in the order that decides the reason."""
    return [
        ("sale_id_vazio", F.col("sale_id").isNull()),
        ("data_invalida", F.col("data_venda").isNull()),
        ("quantidade_invalida", _non_positive("quantidade")),
        ("custo_invalido", _non_positive("custo_unitario")),
        ("preco_invalido", _non_positive("preco_venda_unitario")),
    ]


def _diverges(reported: str, recomputed: str) -> Column:
    return F.when(F.col(reported).isNull(), F.lit(False)).otherwise(
        F.abs(F.col(reported) - F.col(recomputed)) > F.lit(TOLERANCE)
    )


def alert_rules() -> list[tuple[str, Column]]:
    """Rules that flag an accepted sale."""
    m = F.col("margem_lucro")
    return [
        ("flag_fornecedor_vazio", F.col("fornecedor").isNull()),
        (
            "flag_preco_menor_igual_custo",
            F.coalesce(F.col("preco_venda_unitario") <= F.col("custo_unitario"), F.lit(False)),
        ),
        ("flag_margem_fora_faixa", F.coalesce((m < 0) | (m > 1), F.lit(False))),
        ("flag_receita_diverge", _diverges("receita_total_in", "receita_total")),
        ("flag_custo_diverge", _diverges("custo_total_in", "custo_total")),
    ]


def classify(df: DataFrame) -> DataFrame:
    """Add the five alert flags, motivo_rejeicao and classe (clean, flagged, rejected)."""
    reason = F.coalesce(*[F.when(cond, F.lit(name)) for name, cond in critical_rules()])
    flagged = df.withColumns({name: cond for name, cond in alert_rules()})
    any_alert = None
    for f in ALERT_FLAGS:
        term = F.coalesce(F.col(f), F.lit(False))
        any_alert = term if any_alert is None else any_alert | term
    return flagged.withColumn("motivo_rejeicao", reason).withColumn(
        "classe",
        F.when(F.col("motivo_rejeicao").isNotNull(), F.lit("rejected"))
        .when(any_alert, F.lit("flagged"))
        .otherwise(F.lit("clean")),
    )


def _stamped(df: DataFrame, stamp: RunStamp) -> DataFrame:
    return df.withColumns({"processed_at": stamp.processed_at(), "run_id": F.lit(stamp.run_id)})


def route_clean(classified: DataFrame, stamp: RunStamp, extra: tuple[str, ...] = ()) -> DataFrame:
    """Accepted sales with no alert, in the 24-column curated layout (plus `extra` columns)."""
    return _stamped(classified.where(F.col("classe") == "clean"), stamp).select(*CURATED_COLUMNS, *extra)


def route_flagged(classified: DataFrame, stamp: RunStamp, extra: tuple[str, ...] = ()) -> DataFrame:
    """Accepted sales with at least one alert, with all five alert flags."""
    flagged = classified.where(F.col("classe") == "flagged")
    return _stamped(flagged, stamp).select(*CURATED_COLUMNS, *ALERT_FLAGS, *extra)


def route_rejected(classified: DataFrame, stamp: RunStamp, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rejected sales with their original text and the rejection reason."""
    return _stamped(classified.where(F.col("classe") == "rejected"), stamp).select(*REJECTED_COLUMNS, *extra)
