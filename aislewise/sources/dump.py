"""Unpack a dump, a table of (`category`, `line`), back into per-category review files."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import md5

from aislewise.concurrency import run_concurrently


def _folder_name() -> Column:
    # Hash category names because they may contain slashes or wildcards, or differ only in case.
    return md5("category")


def dump_locations(dump: DataFrame, folder: str) -> dict[str, str]:
    """Map each category in the dump to its partition directory under `folder`."""
    category_hashes = (
        dump.select("category").distinct().select("category", _folder_name()).collect()
    )
    return {
        category: f"{folder}/source={digest}" for category, digest in category_hashes
    }


def write_lines(dump: DataFrame, folder: str) -> None:
    """Append the raw lines as new files under their `dump_locations`, without a shuffle."""
    lines_df = dump.select(_folder_name().alias("source"), "line")
    lines_df.write.mode("append").partitionBy("source").text(folder)


def unpack_dump(dump: DataFrame, folder: str) -> dict[str, str]:
    """Write the entire dump as JSON Lines files and return each category's location."""
    tasks = partial(dump_locations, dump, folder), partial(write_lines, dump, folder)
    locations, _ = run_concurrently(dump.sparkSession, *tasks)
    return locations
