"""Text normalization for name matching."""

from __future__ import annotations

import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: Column) -> Column:
    """Lowercase a name and remove accents and spaces, regardless of its Unicode normalization form.

    Spark has no built-in Unicode normalization, so that step uses an Arrow UDF. Apply it after aggregating.
    """
    nfd_udf = F.arrow_udf(lambda names: pc.utf8_normalize(names, "NFD"), "string")
    return F.replace(F.lower(F.regexp_replace(nfd_udf(name), r"\p{M}", "")), F.lit(" "))
