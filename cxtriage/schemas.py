"""Shared schemas and the fixed vocabulary of the triage domain."""

from __future__ import annotations

# One finding of a study, as the model service stores it.
FINDING_DDL = (
    "struct<disease:string,probability:double,severity_level:int,"
    "severity_name:string,description:string>"
)
FINDINGS_DDL = f"array<{FINDING_DDL}>"

# JSON keys of an intake message, in the order the message lists them.
MESSAGE_KEYS = (
    "Image Index",
    "Follow-up #",
    "Patient ID",
    "Patient Name",
    "Patient Age",
    "Patient Sex",
    "hdfs_path",
)

# Our column name for each message key.
MESSAGE_COLUMNS = {
    "Image Index": "image_index",
    "Follow-up #": "follow_up",
    "Patient ID": "patient_id",
    "Patient Name": "patient_name",
    "Patient Age": "patient_age",
    "Patient Sex": "patient_sex",
    "hdfs_path": "image_path",
}

# Display names of the severity levels 0-4 (Vietnamese, as the reading room uses).
LEVEL_NAMES = {
    4: "Rất nặng",
    3: "Nặng",
    2: "Trung bình",
    1: "Nhẹ",
    0: "Bình thường",
}

# Findings the scorer emits itself rather than from the catalogue.
NO_FINDING = ("No Finding", 1.0, 0, "Bình thường", "Không phát hiện bất thường")
ERROR_FINDING = ("Error", 0.0, -1, "Lỗi")
# Prefix of the Error finding's description; the failure message follows it.
ERROR_DESCRIPTION_PREFIX = "Ảnh chưa có kết quả: "
UNKNOWN_SEVERITY = (0, "Không xác định", "")

# Decision threshold the scoring job applies to every label.
DEFAULT_THRESHOLD = 0.65

# Intake limits.
MAX_UPLOAD_BYTES = 10 * 1024 * 1024
MIN_IMAGE_SIDE = 224
ALLOWED_EXTENSIONS = (".png", ".jpg", ".jpeg")
ALLOWED_MIME_TYPES = ("image/png", "image/jpeg")

# The reading room works in this fixed offset from UTC.
LOCAL_UTC_OFFSET_HOURS = 7
