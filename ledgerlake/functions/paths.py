"""Column expressions over archive and store object names.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest sequence a ledger file name may carry (the unsigned 32-bit maximum).
MAX_SEQUENCE = 4294967295

# A ledger file name: hex prefix, two dashes, decimal sequence, ".xdr.zst"
# (suffix case-sensitive).
LEDGER_NAME_PATTERN = r"^[A-Fa-f0-9]+--([0-9]+)\.xdr\.zst$"
# The same, also admitting uncompressed ".xdr" files.
LEDGER_NAME_PATTERN_WITH_PLAIN = r"^[A-Fa-f0-9]+--([0-9]+)\.xdr(?:\.zst)?$"
# A range directory name: hex prefix, two dashes, "start-end".
RANGE_DIR_PATTERN = r"^[A-Fa-f0-9]+--([0-9]+)-([0-9]+)$"
# The output store key of a partition object.
STORE_KEY_PATTERN = r"^bronze/([^/]+)/([^/]+)/([^/]+)/([^/]+)/range=([0-9]+)-([0-9]+)/"

PRIMARY_TABLE = "ledgers_lcm_raw"


def last_segment(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def parent_segment(path: Column) -> Column:
    """The name of the directory holding the object."""
    parts = F.split(path, "/")
    return F.when(F.size(parts) >= 2, F.element_at(parts, -2))


def archive_network(path: Column) -> Column:
    """The path segment after ``/archives/``."""
    return F.nullif(F.regexp_extract(path, r"/archives/([^/]+)/", 1), F.lit(""))


def _captured_long(text: Column, pattern: str, group: int) -> Column:
    digits = F.regexp_extract(text, pattern, group)
    return F.when(digits != "", digits.try_cast("bigint"))


def ledger_name_seq(path: Column, admit_plain_xdr: bool = False) -> Column:
    """Sequence in a ledger file name, or NULL when the name is not a ledger
    file name or the number exceeds the unsigned 32-bit range. Plain
    ``.xdr`` names count only with ``admit_plain_xdr``."""
    pattern = LEDGER_NAME_PATTERN_WITH_PLAIN if admit_plain_xdr else LEDGER_NAME_PATTERN
    seq = _captured_long(last_segment(path), pattern, 1)
    return F.when(seq <= MAX_SEQUENCE, seq)


def range_dir_bound(name: Column, which: int) -> Column:
    """Start (1) or end (2) of a range directory name, or NULL."""
    return _captured_long(name, RANGE_DIR_PATTERN, which)


def hex8(value: Column) -> Column:
    """8 upper-case hex digits of ``4294967295 - value``."""
    return F.upper(F.lpad(F.hex(F.lit(MAX_SEQUENCE) - value), 8, "0"))


def dense_ledger_path(root: Column, seq: Column, files_per_dir: int = 64000) -> Column:
    """The archive path of sequence ``seq`` computed from the naming rule."""
    dir_start = F.floor(seq / files_per_dir).cast("bigint") * files_per_dir
    dir_end = dir_start + (files_per_dir - 1)
    return F.concat(root, F.lit("/"), hex8(dir_start), F.lit("--"), dir_start.cast("string"),
                    F.lit("-"), dir_end.cast("string"), F.lit("/"), hex8(seq), F.lit("--"),
                    seq.cast("string"), F.lit(".xdr.zst"))


def dataset_id(version: Column, era_id: Column, network: Column,
               table: Column | None = None) -> Column:
    """SHA-256 hex of ``ledger|<table>|<version>|<era>|<network>``."""
    table = F.lit(PRIMARY_TABLE) if table is None else table
    return F.sha2(F.concat_ws("|", F.lit("ledger"), table, version, era_id, network), 256)


def partition_dir(network: Column, era_id: Column, version: Column,
                  start: Column, end: Column, table: Column | None = None) -> Column:
    """``bronze/N/E/V/<table>/range=S-E/``, the store folder of one partition."""
    table = F.lit(PRIMARY_TABLE) if table is None else table
    return F.concat(F.lit("bronze/"), network, F.lit("/"), era_id, F.lit("/"), version,
                    F.lit("/"), table, F.lit("/range="), start.cast("string"), F.lit("-"),
                    end.cast("string"), F.lit("/"))


def manifest_key(network: Column, era_id: Column, version: Column,
                 start: Column, end: Column) -> Column:
    return F.concat(partition_dir(network, era_id, version, start, end), F.lit("_manifest.json"))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
