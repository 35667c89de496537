"""Jobs over file lists and payloads: scanning, parsing, fixity, identity and reconciliation.

Every job takes the Spark session and the folder holding the input tables.  Payload bytes are only read
where a checksum needs them; the checksum is computed in the scan and only narrow columns are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from migrascope.functions import basename, checksum_by_name, hash_is_valid, key_name
from migrascope.operators import manifest, routing
from migrascope.sources import load, scratch_dir
from migrascope.sources.storage import FolderBackend, StorageBackend, read_files, write_files


def parsed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Non-empty file-list lines parsed into files, success and hash (keyed by ``line_id``)."""
    lines = manifest.non_empty_lines(load(spark, base, "input_lists"))
    return manifest.parse(lines, keep=["line_id"])


def exploded_lines(spark: SparkSession, base: str) -> DataFrame:
    """One row per file token of every parsed line: ``line_id, pos, file``."""
    return manifest.explode_files(parsed_lines(spark, base), ["line_id"])


def payload_meta(spark: SparkSession, base: str) -> DataFrame:
    """``(path, length, md5)`` of every payload; the digest is computed in the scan."""
    return load(spark, base, "payloads").select("path", "length", F.md5("content").alias("md5"))


def filelist_scan(spark: SparkSession, base: str) -> DataFrame:
    """File-list lines as records; only exactly empty lines are skipped."""
    lines = load(spark, base, "input_lists").select("line_id", "list_name", "line_no", "line")
    return manifest.non_empty_lines(lines)


def manifest_parse(spark: SparkSession, base: str) -> DataFrame:
    """Files, success flag and hash of every non-empty line."""
    return parsed_lines(spark, base)


def manifest_emit(spark: SparkSession, base: str) -> DataFrame:
    """Parsed lines rendered back into result-line form ``key TAB value``."""
    parsed = parsed_lines(spark, base)
    key, value = manifest.emit_columns(F.col("files"), F.col("success"), F.col("hash"))
    return parsed.select("line_id", F.concat(key, F.lit("\t"), value).alias("emitted"))


def manifest_explode(spark: SparkSession, base: str) -> DataFrame:
    """One row per file token with its position; a line without files gives one null row."""
    return exploded_lines(spark, base)


def path_basename(spark: SparkSession, base: str) -> DataFrame:
    """Base name of every listed file."""
    rows = exploded_lines(spark, base).where(F.col("file").isNotNull())
    return rows.select("line_id", "pos", basename(F.col("file")).alias("basename"))


def dedupe_in_line(spark: SparkSession, base: str) -> DataFrame:
    """Within a line, the first file of every base name; later files with that base name are skipped."""
    parsed = parsed_lines(spark, base)
    kept = parsed.select("line_id", F.inline(manifest.first_of_each_basename(F.col("files"))))
    return kept.select("line_id", F.col("pos").cast("int"), "file", basename(F.col("file")).alias("basename"))


def hash_valid(spark: SparkSession, base: str) -> DataFrame:
    """Every hash seen in file lists and stage result lines, its validity and how many lines carry it."""
    lists = parsed_lines(spark, base).select("hash")
    stages = manifest.parse(load(spark, base, "stage_lines"), keep=[]).select("hash")
    hashes = lists.unionByName(stages).where(F.col("hash").isNotNull())
    return hashes.groupBy("hash").agg(F.count("*").alias("lines")).select(
        "hash", hash_is_valid(F.col("hash")).alias("valid"), "lines"
    )


def backend_route(spark: SparkSession, base: str) -> DataFrame:
    """Storage backend of every non-empty file-list line."""
    lines = manifest.non_empty_lines(load(spark, base, "input_lists"))
    return lines.select("line_id", routing.backend_of_line(F.col("line")).alias("backend"))


def locator_parse(spark: SparkSession, base: str) -> DataFrame:
    """Repository locators split into backend, object id and datastream, or WebDAV member path."""
    rows = exploded_lines(spark, base).where(F.col("file").isNotNull())
    loc = routing.locator(F.col("file"))
    return rows.where(loc.isNotNull()).select(
        "line_id", "pos", loc["backend"].alias("backend"), loc["pid"].alias("pid"),
        loc["datastream"].alias("datastream"), loc["member"].alias("member"),
    )


def payload_join(spark: SparkSession, base: str) -> DataFrame:
    """Every listed file with its payload's length and MD5; missing payloads keep a row of nulls."""
    rows = exploded_lines(spark, base).where(F.col("file").isNotNull())
    meta = payload_meta(spark, base).withColumnRenamed("path", "file")
    joined = rows.join(meta, "file", "left")
    return joined.select(
        "line_id", "pos", "file", F.col("md5").isNotNull().alias("found"), "length", "md5"
    )


def fixity(spark: SparkSession, base: str) -> DataFrame:
    """Tagged MD5, SHA-1, SHA-256 and byte length of every payload."""
    p = load(spark, base, "payloads")
    md5 = F.md5("content")
    return p.select(
        "path", md5.alias("md5"), F.concat(F.lit("MD5:"), md5).alias("tagged"),
        F.sha1("content").alias("sha1"), F.sha2("content", 256).alias("sha256"),
        F.octet_length("content").cast("long").alias("length"),
    )


# Algorithm names requested for every payload by the checksum job.
CHECKSUM_REQUESTS = ["md5", "SHA1", "sha-1", "SHA-256", "crc32", "Sha-512"]


def checksum_algo(spark: SparkSession, base: str, names: list[str] | None = None) -> DataFrame:
    """Checksum of every payload for every requested algorithm name; unknown names give null."""
    names = names or CHECKSUM_REQUESTS
    p = load(spark, base, "payloads").select("path", "content")
    req = p.select("path", "content", F.explode(F.array(*[F.lit(n) for n in names])).alias("algorithm"))
    return req.select("path", "algorithm", checksum_by_name(F.col("content"), F.col("algorithm")).alias("checksum"))


def checksum_log(spark: SparkSession, base: str) -> DataFrame:
    """Checksum log line ``*** MD5 checksum for "<name>": <hex>`` of every payload."""
    p = load(spark, base, "payloads")
    return p.select(
        "path",
        F.concat(F.lit('*** MD5 checksum for "'), basename(F.col("path")), F.lit('": '), F.md5("content")).alias("line"),
    )


def content_identity(spark: SparkSession, base: str) -> DataFrame:
    """Payloads grouped by identical bytes: copies, sorted paths, size and distinct key names."""
    meta = payload_meta(spark, base).withColumn("key", key_name(basename(F.col("path"))))
    return meta.groupBy("md5").agg(
        F.count("*").alias("copies"),
        F.sort_array(F.collect_list("path")).alias("paths"),
        F.min("length").alias("bytes"),
        F.count_distinct("key").alias("key_names"),
    )


def output_plausible(spark: SparkSession, base: str, min_length: int = 200) -> DataFrame:
    """For every original, whether its ``.jp2`` output exists and is longer than ``min_length`` bytes."""
    p = load(spark, base, "payloads").select("path", "length")
    originals = p.where(~F.col("path").endswith(".jp2")).select("path", F.concat("path", F.lit(".jp2")).alias("output"))
    outputs = p.where(F.col("path").endswith(".jp2")).select(F.col("path").alias("output"), "length")
    joined = originals.join(outputs, "output", "left")
    plausible = F.coalesce(F.col("length") > min_length, F.lit(False))
    return joined.select(
        "path", "output", "length", plausible.alias("plausible"),
        F.when(plausible, F.lit("")).otherwise(F.lit("ERROR: file not readable")).alias("log"),
    )


def duplicate_migrations(spark: SparkSession, base: str) -> DataFrame:
    """Identical originals listed under several paths, with the bytes migrated more than once."""
    listed = exploded_lines(spark, base).where(F.col("file").isNotNull()).select(F.col("file").alias("path")).distinct()
    meta = payload_meta(spark, base)
    matched = listed.join(meta, "path")
    agg = matched.groupBy("md5").agg(
        F.count("*").alias("listed"), F.min("length").alias("_len"),
        F.sort_array(F.collect_list("path")).alias("paths"),
    )
    return agg.where(F.col("listed") >= 2).select(
        "md5", "listed", ((F.col("listed") - 1) * F.col("_len")).alias("wasted_bytes"), "paths"
    )


def unlisted_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Listed files without a payload, and stored originals that no list mentions."""
    listed = exploded_lines(spark, base).where(
        F.col("file").isNotNull() & (F.col("file") != "") & ~F.col("file").startswith("http")
    ).select(F.col("file").alias("path")).distinct().withColumn("_l", F.lit(True))
    stored = load(spark, base, "payloads").where(~F.col("path").endswith(".jp2")).select("path").withColumn(
        "_s", F.lit(True)
    )
    both = listed.join(stored, "path", "full_outer")
    side = F.when(F.col("_s").isNull(), "missing_payload").when(F.col("_l").isNull(), "unlisted")
    return both.select("path", side.alias("side")).where(F.col("side").isNotNull())


def sink_route(spark: SparkSession, base: str, min_length: int = 200, out_dir: str | None = None) -> DataFrame:
    """Destination of every migrated output by backend and success; the outputs are written where routed.

    The output bytes go to one table partitioned by ``route``: the backend's own folder, or ``quarantine``
    for failed Fedora outputs (see :func:`write_routed_outputs`).  The returned decisions carry no bytes.
    """
    lines = manifest.non_empty_lines(load(spark, base, "input_lists"))
    parsed = manifest.parse(lines, keep=["line_id", "line"])
    rows = manifest.explode_files(
        parsed.withColumn("backend", routing.backend_of_line(F.col("line"))), ["line_id", "backend"]
    ).where(F.col("file").isNotNull() & (F.col("file") != ""))
    outputs = load(spark, base, "payloads").where(F.col("path").endswith(".jp2")).select(
        F.col("path").alias("_out"), F.col("length").alias("_len"), F.col("content").alias("_content")
    )
    joined = rows.join(outputs, F.concat(F.col("file"), F.lit(".jp2")) == F.col("_out"), "left")
    success = F.coalesce(F.col("_len") > min_length, F.lit(False))
    loc = routing.locator(F.col("file"))
    routed = joined.select(
        "line_id", "pos", "backend", success.alias("success"),
        routing.destination(F.col("backend"), success, F.col("file"), loc).alias("destination"),
        F.col("_content").alias("content"),
    )
    write_routed_outputs(routed, out_dir or scratch_dir(spark, "sink_route"))
    return routed.drop("content")


def storage_copy(spark: SparkSession, base: str, backend: StorageBackend | None = None) -> DataFrame:
    """Copy every payload into a storage backend, then read it from there: location, length and MD5 of its bytes.

    ``backend`` is by default a new folder under the shared checkpoint folder.
    """
    target = scratch_dir(spark, "storage_copy")
    backend = backend or FolderBackend(f"{target}/files")
    write_files(load(spark, base, "payloads"), backend).write.parquet(f"{target}/written")
    back = read_files(spark.read.parquet(f"{target}/written"), backend)
    return back.select("path", "location", F.octet_length("content").cast("long").alias("length"), F.md5("content").alias("md5"))


def write_routed_outputs(routed: DataFrame, out_dir: str) -> None:
    """Write routed outputs in one pass, partitioned by ``route``.

    ``route`` is ``quarantine`` for failed Fedora outputs and the backend otherwise, so delivered outputs
    land under ``route=<backend>`` and failed repository outputs under ``route=quarantine``.
    """
    quarantined = (F.col("backend") == "Fedora") & ~F.col("success")
    routed.withColumn("route", F.when(quarantined, F.lit("quarantine")).otherwise(F.col("backend"))).write.mode(
        "overwrite"
    ).partitionBy("route").parquet(out_dir)


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating what the jobs
# above return; the test suite compares each job with its statement.

FIXITY_SQL = """
select path, md5(content) as md5, 'MD5:' || md5(content) as tagged, sha1(content) as sha1,
       sha256(content) as sha256, octet_length(content)::bigint as length
from payloads
"""

CHECKSUM_LOG_SQL = """
select path, '*** MD5 checksum for "' || regexp_extract(path, '[^/]*$') || '": ' || md5(content) as line
from payloads
"""

OUTPUT_PLAUSIBLE_SQL = """
select o.path, o.path || '.jp2' as output, d.length,
       coalesce(d.length > 200, false) as plausible,
       case when coalesce(d.length > 200, false) then '' else 'ERROR: file not readable' end as log
from payloads o left join payloads d on d.path = o.path || '.jp2'
where not ends_with(o.path, '.jp2')
"""

CONTENT_IDENTITY_SQL = """
with p as (
  select path, length, md5(content) as md5,
         list_filter(string_split(regexp_extract(path, '[^/]*$'), '.'), lambda x: x <> '') as pieces,
         regexp_extract(path, '[^/]*$') as base
  from payloads
)
select md5, count(*) as copies, list_sort(list(path)) as paths, min(length) as bytes,
       count(distinct case when len(pieces) < 2 then base else pieces[1] || '.' || pieces[2] end) as key_names
from p group by md5
"""

FILELIST_SCAN_SQL = """
select line_id, list_name, line_no, line from input_lists where line <> ''
"""

BACKEND_ROUTE_SQL = """
select line_id,
       case when contains(line, 'http://fedora.repo.invalid:8080/fedora/get/') then 'Fedora'
            when contains(line, 'https://dav.store.invalid/webdav/') then 'WebDAV'
            else 'HDFS' end as backend
from input_lists where line <> ''
"""


def parsed_lines_sql(table: str, cols: str, where: str = "true") -> str:
    """A ``parsed`` CTE over ``table``: ``cols``, then ``files``, ``success`` and ``hash`` of each line.

    Trailing commas go first (Java's split drops trailing empty tokens), then tokens are trimmed of
    characters <= U+0020; the last ``SUCCESS:`` and ``HASH:`` tags win, every other token is a file.
    """
    return rf"""
with k as (select {cols}, regexp_replace(line, ',+$', '') as kept from {table} where {where}),
t as (
  select {cols},
         case when kept = '' then []::varchar[]
              else list_transform(string_split(kept, ','),
                                  lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) end as toks
  from k
),
tags as (
  select {cols},
         list_filter(toks, lambda x: not (starts_with(x, 'HASH:') or starts_with(x, 'SUCCESS:'))) as files,
         list_filter(toks, lambda x: starts_with(x, 'SUCCESS:'))[-1] as last_flag,
         list_filter(toks, lambda x: starts_with(x, 'HASH:'))[-1] as last_hash
  from t
),
parsed as (
  select {cols}, files,
         case when last_flag is not null then coalesce(lower(substr(last_flag, 9)) = 'true', false) end as success,
         substr(last_hash, 6) as hash
  from tags
)"""


_INPUT_LINES = parsed_lines_sql("input_lists", "line_id", "line <> ''")

MANIFEST_PARSE_SQL = _INPUT_LINES + """
select line_id, files, success, hash from parsed
"""

MANIFEST_EMIT_SQL = _INPUT_LINES + """
select line_id,
       case when len(files) = 0 and coalesce(hash, '') <> '' and not coalesce(success, false) then chr(9) || 'SUCCESS:false, HASH:' || hash
            else array_to_string(list_transform(files, lambda f: f || ', '), '') || chr(9) || 'SUCCESS:'
                 || case when coalesce(success, false) then 'true' else 'false' end || ', '
                 || case when coalesce(hash, '') <> '' then 'HASH:' || hash || ',' else '' end
       end as emitted
from parsed
"""

_EXPLODED = _INPUT_LINES + """,
exploded as (
  select line_id, unnest(range(len(files)))::int as pos, unnest(files) as file from parsed where len(files) > 0
  union all
  select line_id, null::int as pos, null::varchar as file from parsed where len(files) = 0
)"""

MANIFEST_EXPLODE_SQL = _EXPLODED + """
select line_id, pos, file from exploded
"""

PATH_BASENAME_SQL = _EXPLODED + """
select line_id, pos, string_split(file, '/')[-1] as basename from exploded where file is not null
"""

DEDUPE_IN_LINE_SQL = _EXPLODED + """
select line_id, pos, file, basename from (
  select line_id, pos, file, string_split(file, '/')[-1] as basename,
         row_number() over (partition by line_id, string_split(file, '/')[-1] order by pos) as rn
  from exploded where file is not null
) where rn = 1
"""

HASH_VALID_SQL = """
with inputs as (""" + _INPUT_LINES + """ select hash from parsed),
stages as (""" + parsed_lines_sql("stage_lines", "result_id") + """ select hash from parsed),
hashes as (select hash from inputs union all select hash from stages)
select hash, regexp_full_match(hash, '[0-9a-fA-F]{32}') as valid, count(*)::bigint as lines
from hashes where hash is not null group by hash
"""

PAYLOAD_JOIN_SQL = _EXPLODED + """
select e.line_id, e.pos, e.file, p.path is not null as found, p.length, md5(p.content) as md5
from exploded e left join payloads p on p.path = e.file
where e.file is not null
"""

UNLISTED_PAYLOADS_SQL = _EXPLODED + """,
listed as (
  select distinct file as path from exploded
  where file is not null and file <> '' and not starts_with(file, 'http')
),
stored as (select path from payloads where not ends_with(path, '.jp2'))
select coalesce(l.path, s.path) as path, case when s.path is null then 'missing_payload' else 'unlisted' end as side
from listed l full join stored s on s.path = l.path
where l.path is null or s.path is null
"""

DUPLICATE_MIGRATIONS_SQL = _EXPLODED + """,
listed as (select distinct file as path from exploded where file is not null),
m as (select l.path, md5(p.content) as md5, p.length from listed l join payloads p on p.path = l.path)
select md5, count(*)::bigint as listed, ((count(*) - 1) * min(length))::bigint as wasted_bytes,
       list_sort(list(path)) as paths
from m group by md5 having count(*) >= 2
"""

_FEDORA = "http://fedora.repo.invalid:8080/fedora/get/"
_WEBDAV = "https://dav.store.invalid/webdav/"

LOCATOR_PARSE_SQL = _EXPLODED + f"""
, r as (select line_id, pos, file, substr(file, {len(_FEDORA) + 1}) as rest from exploded)
select line_id, pos,
       case when starts_with(file, '{_FEDORA}') then 'Fedora' else 'WebDAV' end as backend,
       case when starts_with(file, '{_FEDORA}') then split_part(rest, '/', 1) end as pid,
       case when starts_with(file, '{_FEDORA}') and strpos(rest, '/') > 0 then split_part(rest, '/', 2) end as datastream,
       case when starts_with(file, '{_WEBDAV}') then substr(file, {len(_WEBDAV) + 1}) end as member
from r where starts_with(file, '{_FEDORA}') or starts_with(file, '{_WEBDAV}')
"""

SINK_ROUTE_SQL = parsed_lines_sql("input_lists", "line_id, line", "line <> ''") + f""",
b as (
  select line_id, files,
         case when contains(line, '{_FEDORA}') then 'Fedora' when contains(line, '{_WEBDAV}') then 'WebDAV'
              else 'HDFS' end as backend
  from parsed
),
ex as (
  select line_id, backend, unnest(range(len(files)))::int as pos, unnest(files) as file from b where len(files) > 0
),
j as (
  select ex.*, coalesce(d.length > 200, false) as success, string_split(file, '/')[-1] || '.jp2' as name,
         case when starts_with(file, '{_FEDORA}') then substr(file, {len(_FEDORA) + 1}) end as rest
  from ex left join payloads d on d.path = ex.file || '.jp2'
  where file <> ''
)
select line_id, pos, backend, success,
       case when backend = 'Fedora' and success
              then '{_FEDORA}' || split_part(rest, '/', 1) || ':'
                   || case when strpos(rest, '/') > 0 then split_part(rest, '/', 2) end
            when backend = 'Fedora' then '/quarantine/' || name
            when backend = 'HDFS' then '/migrated/' || name
            else '{_WEBDAV}migrated/' || name end as destination
from j
"""
