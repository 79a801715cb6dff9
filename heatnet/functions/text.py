"""Text cleanup as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatnet import registry as R


def normalise_srs(srs: Column) -> Column:
    """'25832', ' epsg:25832 ' and 'EPSG:25832' all become 'EPSG:25832'."""
    s = F.upper(F.trim(srs))
    return F.when(s.rlike(r"^[0-9]+$"), F.concat(F.lit("EPSG:"), s)).otherwise(s)


def known_srs(srs: Column) -> Column:
    return srs.isin(*R.KNOWN_SRS)


def html_unescape(s: Column) -> Column:
    """Undo the escaping a web form applies to posted JSON: '&quot;' to '"', then '&amp;' to '&'.

    Only these two entities are decoded; other entity-like text is data and
    stays as it is.
    """
    return F.replace(F.replace(s, F.lit("&quot;"), F.lit('"')), F.lit("&amp;"), F.lit("&"))


def text_after_last_dot(s: Column) -> Column:
    return F.substring_index(s, ".", -1)
