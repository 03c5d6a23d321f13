"""Upload validation: demographics, file checks and header dimensions."""

from __future__ import annotations

import struct
import zlib

from pyspark.sql import functions as F
from cxtriage.operators import intake


def png_bytes(width: int, height: int, value: int = 128, pad_to: int | None = None) -> bytes:
    """A grey 8-bit PNG with constant pixels, optionally padded after IEND to a given size."""
    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    raw = b"".join(b"\x00" + bytes([value]) * width for _ in range(height))
    out = b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0))
    out += chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")
    if pad_to is not None:
        out += b"\x00" * (pad_to - len(out))
    return out


def jpeg_header(width: int, height: int) -> bytes:
    app0 = b"\xff\xe0" + struct.pack(">H", 16) + b"JFIF\x00\x01\x01\x00\x00\x01\x00\x01\x00\x00"
    sof = b"\xff\xc0" + struct.pack(">HBHHB", 11, 8, height, width, 1) + b"\x01\x11\x00"
    return b"\xff\xd8" + app0 + sof


def test_file_reject_reasons(spark):
    files = [
        ("ok.png", png_bytes(224, 224)),
        ("upper.PNG", png_bytes(224, 224)),
        ("narrow.png", png_bytes(223, 224)),
        ("tiny.png", png_bytes(64, 64)),
        ("anim.gif", b"GIF89a" + b"\x00" * 10),
        ("max.png", png_bytes(300, 300, pad_to=10_485_760)),
        ("over.png", png_bytes(300, 300, pad_to=10_485_761)),
    ]
    df = spark.createDataFrame(files, "path string, content binary").withColumn("length", F.length("content").cast("long"))
    got = {r["path"]: r["reject_reason"] for r in intake.validate_files(df).collect()}
    assert got == {
        "ok.png": None, "upper.PNG": None, "narrow.png": "bad_dimensions", "tiny.png": "bad_dimensions",
        "anim.gif": "bad_extension", "max.png": None, "over.png": "too_large",
    }


def test_demographic_reasons(spark):
    rows = [
        (1, None, None, 30, "M", 0), (2, "", "", 30, "M", 0), (3, "P1", None, -1, "M", 0), (4, "P1", None, 0, "M", 0),
        (5, "P1", None, 150, "", 0), (6, "P1", None, 151, "M", 0), (7, None, "An", 30, "m", 0), (8, None, "An", None, None, 0),
        (9, "P1", None, 30, "F", -1), (10, "P1", None, 30, "X", -1),
    ]
    df = spark.createDataFrame(rows, "request_id long, patient_id string, patient_name string, patient_age int, patient_sex string, follow_up int")
    got = {r["request_id"]: r["reason"] for r in intake.validate_demographics(df).collect()}
    assert got == {1: "no_patient", 2: "no_patient", 3: "bad_age", 4: None, 5: None, 6: "bad_age", 7: "bad_sex",
                   8: None, 9: "bad_follow_up", 10: "bad_sex"}


def test_intake_resolves_and_creates_patients_once_per_name(spark):
    # Made-up registry and uploads for the test.
    patients = spark.createDataFrame(
        [("P9", "NGUYỄN An", "2024-01-02T00:00:00"), ("P8", "nguyễn an", "2024-01-01T00:00:00")],
        "patient_id string, patient_name string, created_at string",
    )
    files = spark.createDataFrame([("f:/x.png", png_bytes(300, 300))], "path string, content binary").withColumn(
        "length", F.length("content").cast("long")
    )
    reqs = spark.createDataFrame(
        [
            (1, "2025-01-01 00:00:00", "x.png", "image/png", "f:/x.png", None, "Nguyễn An", 30, "M", 0),
            (2, "2025-01-01 00:00:01", "x.png", "image/png", "f:/x.png", None, "Nguyen An", 30, "M", 0),
            (3, "2025-01-01 00:00:02", "x.png", "image/png", "f:/x.png", None, "NGUYEN AN", 30, "M", 0),
            (4, "2025-01-01 00:00:03", "x.png", "image/png", "f:/x.png", "P77", None, 30, "M", 0),
            (5, "2025-01-01 00:00:04", "x.png", "image/png", "f:/missing.png", "P77", None, 30, "M", 0),
            (6, "2025-01-01 00:00:05", "x.gif", "image/png", "f:/x.png", "P77", None, 30, "M", 0),
            (7, "2025-01-01 00:00:06", "x.png", "application/octet-stream", "f:/x.png", "P77", None, 30, "M", 0),
        ],
        "request_id long, received_at string, filename string, content_type string, staged_path string, patient_id string, "
        "patient_name string, patient_age int, patient_sex string, follow_up int",
    ).withColumn("received_at", F.to_timestamp("received_at"))
    out = {r["request_id"]: r for r in intake.intake_outcome(intake.screen_uploads(reqs, files), patients).collect()}
    assert out[1]["patient_id"] == "P8" and not out[1]["patient_created"]  # earliest namesake
    assert out[2]["patient_created"] and out[2]["patient_id"] == out[3]["patient_id"]  # one new id per folded name
    assert out[2]["patient_id"].startswith("P")
    assert out[4]["patient_id"] == "P77" and out[4]["accepted"]
    assert (out[5]["reject_reason"], out[6]["reject_reason"], out[7]["reject_reason"]) == ("missing_file", "bad_extension", "bad_mime")
