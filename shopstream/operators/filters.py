"""Row filters of the jobs. All compare exact stored text: case and spaces matter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# URL endings of static assets: stylesheets, scripts and images. Matched case-sensitively
# against the very last characters of the URL, so '/a.js?v=1' and '/a.JPG' stay.
STATIC_EXTENSIONS = ("css", "js", "png", "ico", "jpg")


def page_view_events(df: DataFrame, behavior: str = "pv", keep_behavior: bool = False) -> DataFrame:
    """Keep rows whose ``behavior`` is exactly ``behavior`` (item views by default)."""
    out = df.where(F.col("behavior") == F.lit(behavior))
    return out if keep_behavior else out.drop("behavior")


def requests_by_method(df: DataFrame, method: str = "GET") -> DataFrame:
    """Keep requests whose HTTP method is exactly ``method``."""
    return df.where(F.col("method") == F.lit(method))


def drop_static_assets(df: DataFrame, exts=STATIC_EXTENSIONS, url_col: str = "url") -> DataFrame:
    """Drop requests whose URL ends with ``.<ext>`` for any listed extension."""
    url = F.col(url_col)
    is_static = None
    for ext in exts:
        cond = url.endswith("." + ext)
        is_static = cond if is_static is None else (is_static | cond)
    if is_static is None:
        return df
    return df.where(~F.coalesce(is_static, F.lit(False)))


def exclude_behavior(df: DataFrame, behavior: str = "UNINSTALL") -> DataFrame:
    """Drop rows whose behaviour is exactly ``behavior``; null and other spellings stay."""
    return df.where(~F.col("behavior").eqNullSafe(F.lit(behavior)))


def page_requests(requests: DataFrame, method: str = "GET", exts=STATIC_EXTENSIONS) -> DataFrame:
    """Requests that count as page views: the given method, static assets excluded."""
    return drop_static_assets(requests_by_method(requests, method), exts)
