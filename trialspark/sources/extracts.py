"""Extracts of other studies: CSV files whose column names follow another convention."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trialspark.sources.schemas import PARTICIPANTS

#: Names that lower case and underscores alone don't make canonical.
RENAMED = {"subjectid": "ptid"}


class ColumnClashError(ValueError):
    """Several columns of an extract would get the same canonical name."""


def canonical_names(names: list[str]) -> list[str]:
    """Lower case with underscores for dots; fails, naming the columns, if two become the same."""
    found = [n.strip().lower().replace(".", "_") for n in names]
    found = [RENAMED.get(n, n) for n in found]
    sources = defaultdict(list)
    for name, source in zip(found, names):
        sources[name].append(source)
    clashes = [f"{', '.join(s)} -> {name}" for name, s in sources.items() if len(s) > 1]
    if clashes:
        raise ColumnClashError("columns with the same canonical name: " + "; ".join(clashes))
    return found


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV extract of participants, 'NA' for null, under canonical names and types.

    The header is read by itself, since a reader that uses it would rename repeated columns silently. A value
    that doesn't fit its column's type stops the job. Unknown columns stay text.
    """
    header = spark.read.csv(path).first()
    types = {f.name: f.dataType for f in PARTICIPANTS}
    schema = T.StructType([T.StructField(n, types.get(n, T.StringType())) for n in canonical_names(list(header))])
    return spark.read.csv(path, schema=schema, header=True, nullValue="NA", mode="FAILFAST")
