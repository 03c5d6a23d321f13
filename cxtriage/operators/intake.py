"""Upload intake: validate requests and files, resolve patients, build study messages.

The checks run in a fixed order and the first failure is the request's
reject reason: demographics (patient, age, sex, follow-up), then the file
(present, size, extension, MIME type, readable header of at least
224 x 224).  File facts are computed next to the file scan, so only small
columns (never image bytes) take part in the joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cxtriage.session import ship_package
from cxtriage.functions.images import extension, image_size
from cxtriage.functions.names import blank_to_null, match_key, name_key
from cxtriage.functions.paths import batch_folder, image_location
from cxtriage.functions.timecols import iso_local_text
from cxtriage.operators import registry
from cxtriage.operators.joins import spread_null_key
from cxtriage.schemas import ALLOWED_EXTENSIONS, ALLOWED_MIME_TYPES, MAX_UPLOAD_BYTES, MIN_IMAGE_SIDE


def file_facts(files: DataFrame) -> DataFrame:
    """path, length, extension, width, height of each file (the bytes stay behind)."""
    ship_package(files.sparkSession)
    size = image_size(F.col("content"))
    return files.select(
        "path", "length", extension(F.col("path")).alias("extension"),
        size["width"].alias("width"), size["height"].alias("height"),
    )


def file_reject_reason(length: Column, ext: Column, width: Column, height: Column) -> Column:
    return (
        F.when(length > MAX_UPLOAD_BYTES, F.lit("too_large"))
        .when(~F.coalesce(ext.isin(*ALLOWED_EXTENSIONS), F.lit(False)), F.lit("bad_extension"))
        .when(
            width.isNull() | height.isNull() | (width < MIN_IMAGE_SIDE) | (height < MIN_IMAGE_SIDE),
            F.lit("bad_dimensions"),
        )
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Each image file with its dimensions and first reject reason (too_large, bad_extension, bad_dimensions)."""
    facts = file_facts(files)
    reason = file_reject_reason(F.col("length"), F.col("extension"), F.col("width"), F.col("height"))
    return facts.select("path", "width", "height", reason.alias("reject_reason"), reason.isNull().alias("valid"))


def validate_demographics(requests: DataFrame) -> DataFrame:
    """Each request with its first demographic reject reason (null when valid)."""
    reason = registry.demographics_reason(
        F.col("patient_id"), F.col("patient_name"), F.col("patient_age"), F.col("patient_sex"), F.col("follow_up")
    )
    return requests.select(
        "request_id",
        blank_to_null(F.col("patient_id")).alias("patient_id"),
        blank_to_null(F.col("patient_name")).alias("patient_name"),
        reason.alias("reason"),
        reason.isNull().alias("valid"),
    )


def staged_files(files: DataFrame, requests: DataFrame) -> DataFrame:
    """The files between the first and last staged path of the requests.

    Both ends are known before the scan starts and reach it as a filter, so of a
    table laid out by path (``storage.write_by_path``) only the parts that can
    hold the requests' files are read, not all images ever stored.
    """
    staged = requests.select("staged_path").filter("staged_path is not null")
    # Top-1 queries: Spark would merge a minimum and a maximum into one record, whose fields don't reach the scan.
    first, last = (staged.orderBy(end).limit(1).scalar() for end in (F.asc("staged_path"), F.desc("staged_path")))
    return files.filter((F.col("path") >= first) & (F.col("path") <= last))


def screen_uploads(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Requests with the first failing check of demographics and staged file, else null.

    Adds ``reject_reason`` and the staged file's ``length`` and ``extension``.
    """
    facts = file_facts(staged_files(files, requests)).withColumnRenamed("path", "_fpath").withColumnRenamed("extension", "_fext")
    j = requests.join(facts, F.col("staged_path") == F.col("_fpath"), "left")
    demo = registry.demographics_reason(
        F.col("patient_id"), F.col("patient_name"), F.col("patient_age"), F.col("patient_sex"), F.col("follow_up")
    )
    name_ext = extension(F.col("filename"))
    reason = (
        F.when(demo.isNotNull(), demo)
        .when(F.col("_fpath").isNull(), F.lit("missing_file"))
        .when(F.col("length") > MAX_UPLOAD_BYTES, F.lit("too_large"))
        .when(~F.coalesce(name_ext.isin(*ALLOWED_EXTENSIONS), F.lit(False)), F.lit("bad_extension"))
        .when(~F.coalesce(F.col("content_type").isin(*ALLOWED_MIME_TYPES), F.lit(False)), F.lit("bad_mime"))
        .when(
            F.col("width").isNull() | F.col("height").isNull()
            | (F.col("width") < MIN_IMAGE_SIDE) | (F.col("height") < MIN_IMAGE_SIDE),
            F.lit("bad_dimensions"),
        )
    )
    return j.withColumn("reject_reason", reason).withColumn("file_extension", name_ext).drop(
        "_fpath", "_fext", "width", "height"
    )


def with_resolution(screened: DataFrame, patients: DataFrame) -> DataFrame:
    """Add the patient resolution to every screened request, in one pass.

    ``resolved_id`` = the given id, else the earliest registry patient whose
    name equals the upload name ignoring case, else a new id (one per
    lower-cased name); ``patient_created`` marks the new ones.  Both are
    null for rejected requests: validation comes before any patient is
    created.  Requests that give an id or no name carry no match key and
    never meet the registry index.
    """
    given = blank_to_null(F.col("patient_id"))
    name = blank_to_null(F.col("patient_name"))
    wants_match = given.isNull() & name.isNotNull()
    keyed = screened.withColumns(
        {
            "_mk": F.when(wants_match, match_key(F.col("patient_name"))),
            "name_key": F.when(wants_match, name_key(F.col("patient_name"))),
        }
    )
    idx = registry.name_index(patients)
    # Requests without a match key get a unique one, so they spread over tasks.
    j = keyed.join(idx, spread_null_key(F.col("_mk"), F.col("request_id")) == F.col("match_key"), "left")
    accepted = F.col("reject_reason").isNull()
    return j.withColumns(
        {
            "patient_created": F.when(accepted, given.isNull() & F.col("matched_id").isNull()),
            "resolved_id": F.when(
                accepted, F.coalesce(given, F.col("matched_id"), registry.new_patient_id(F.col("name_key")))
            ),
        }
    ).drop("_mk", "match_key", "matches")


def resolve_accepted(screened: DataFrame, patients: DataFrame) -> DataFrame:
    """Accepted requests with their resolved (or new) patient id."""
    return with_resolution(screened, patients).filter(F.col("reject_reason").isNull())


def intake_outcome(screened: DataFrame, patients: DataFrame) -> DataFrame:
    """One row per request: accepted, reject_reason, resolved patient_id and whether it is new."""
    return with_resolution(screened, patients).select(
        "request_id",
        F.col("reject_reason").isNull().alias("accepted"),
        "reject_reason",
        F.col("resolved_id").alias("patient_id"),
        F.coalesce(F.col("patient_created"), F.lit(False)).alias("patient_created"),
    )


def new_image_index(request_id: Column, file_extension: Column) -> Column:
    """A new unique stored name for an upload: a UUID-shaped hash of the request id plus its extension."""
    h = F.sha2(F.concat(F.lit("upload:"), request_id.cast("string")), 256)
    uuid = F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )
    return F.concat(uuid, file_extension)


def study_messages(accepted: DataFrame, store_root: str) -> DataFrame:
    """The JSON study message of each accepted upload, demographics taken from the upload.

    ``accepted`` comes from ``resolve_accepted``.  Absent values are JSON
    nulls, never dropped; non-ASCII text is kept as is.
    """
    index = new_image_index(F.col("request_id"), F.col("file_extension"))
    path = image_location(store_root, batch_folder(F.col("received_at")), index)
    msg = F.struct(
        index.alias("Image Index"),
        F.col("follow_up").cast("int").alias("Follow-up #"),
        F.col("resolved_id").alias("Patient ID"),
        blank_to_null(F.col("patient_name")).alias("Patient Name"),
        F.col("patient_age").alias("Patient Age"),
        blank_to_null(F.col("patient_sex")).alias("Patient Sex"),
        path.alias("hdfs_path"),
        iso_local_text(F.col("received_at")).alias("timestamp"),
    )
    return accepted.select(
        "request_id", index.alias("image_index"), path.alias("image_path"),
        F.to_json(msg, {"ignoreNullFields": "false"}).alias("value"),
    )


def stored_images(accepted: DataFrame, files: DataFrame) -> DataFrame:
    """Bytes of the accepted uploads with their batch folder and new stored name.

    The join moves image bytes once, keyed by the staged path.
    """
    names = accepted.select(
        "request_id", "staged_path",
        batch_folder(F.col("received_at")).alias("batch"),
        new_image_index(F.col("request_id"), F.col("file_extension")).alias("image_index"),
    )
    return names.join(staged_files(files, names).select(F.col("path").alias("staged_path"), "content"), "staged_path").select(
        "batch", "image_index", "content"
    )


def apply_intake(requests: DataFrame, files: DataFrame, patients: DataFrame, store_root: str, outputs: dict) -> dict:
    """Run the whole intake on a table of upload requests and write its results.

    Images are stored under ``store_root``, where their messages say.
    ``outputs`` names the other targets: 'messages' (the outbox), 'patients'
    (registry table to append auto-created patients to) and 'rejects'.
    Validation comes first; patients are only created for accepted uploads.
    A rerun adds nothing.  Returns the number of newly published messages.
    """
    from cxtriage.operators import storage

    screened = screen_uploads(requests, files)
    accepted = resolve_accepted(screened, patients)
    storage.store_images(stored_images(accepted, files), store_root)
    published = storage.publish_messages(study_messages(accepted, store_root), outputs["messages"])
    created = (
        accepted.filter("patient_created")
        .groupBy("name_key")
        .agg(F.min(F.struct("received_at", "request_id", "patient_name", "patient_age", "patient_sex")).alias("_r"))
        .select(
            registry.new_patient_id(F.col("name_key")).alias("patient_id"),
            F.col("_r.patient_name").alias("patient_name"),
            F.col("_r.patient_age").alias("patient_age"),
            F.col("_r.patient_sex").alias("patient_sex"),
            F.lit("").alias("phone"), F.lit("").alias("address"), F.lit(registry.AUTO_NOTE).alias("notes"),
            iso_local_text(F.col("_r.received_at")).alias("created_at"),
        )
    )
    storage.append_missing(created, outputs["patients"], "patient_id")
    rejects = screened.filter(F.col("reject_reason").isNotNull()).select("request_id", "reject_reason")
    storage.append_missing(rejects, outputs["rejects"], "request_id")
    return {"published": published}
