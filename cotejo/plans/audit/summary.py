"""Read and write the three-row summary that marks a run as complete, and build the completion notice from it."""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cotejo.operators.frames import lowercase_columns
from cotejo.sources import files
from cotejo.sources.delimited import read_delimited

SUMMARY_FILE = "Summary.txt"

# The summary's header and the labels of its three rows.
SUMMARY_HEADER = ("Observacion", "Cantidad", "Ruta")
SUMMARY_LABELS = (
    "Cantidad de dias con Diferencia",
    "No Registrados en TeraData",
    "No Registrados en Datos Abiertos",
)


@dataclass(frozen=True)
class CompletionNotice:
    """Notification content for the caller to send after a run. A clean run has no ``figures`` or ``attachments``."""

    clean: bool
    figures: tuple[str, ...] = ()
    attachments: tuple[str, ...] = ()


def write_summary(
    spark: SparkSession, folder: str, counts: Sequence[int], paths: Sequence[str | None]
) -> None:
    """Atomically write each label's count and detail path to one file, which is also the run's completion marker."""
    rows = zip(SUMMARY_LABELS, counts, paths, strict=True)
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="|", lineterminator="\n").writerows(
        [SUMMARY_HEADER, *rows]
    )
    files.write_text_atomically(spark, f"{folder}/{SUMMARY_FILE}", buffer.getvalue())


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the summary file in a run's folder."""
    schema = "{} string, {} bigint, {} string".format(*SUMMARY_HEADER)
    return lowercase_columns(read_delimited(spark, f"{folder}/{SUMMARY_FILE}", schema))


def build_completion_notice(spark: SparkSession, folder: str) -> CompletionNotice:
    """Build a finished run's notice from its persisted summary. The run is clean if the mismatch count is zero."""
    rows = read_summary(spark, folder).collect()
    if rows[0].cantidad == 0:
        return CompletionNotice(clean=True)
    metrics = tuple(f"{row.observacion}: {row.cantidad}" for row in rows)
    return CompletionNotice(False, metrics, tuple(row.ruta for row in rows if row.ruta))
