"""File readers: image folders, manifest CSV, severity CSV and caption JSON lines."""

from __future__ import annotations

import os
from cxtriage.sources import files
from tests.test_intake import png_bytes


def test_image_folder_reads_bytes_and_lists_without_them(spark, scratch):
    root = f"{scratch}/images/batch_20250101_000000"
    os.makedirs(root)
    with open(f"{root}/a.png", "wb") as fh:
        fh.write(png_bytes(230, 240))
    with open(f"{root}/b.PNG", "wb") as fh:
        fh.write(png_bytes(300, 300))
    with open(f"{root}/notes.txt", "w") as fh:
        fh.write("not an image")
    imgs = files.read_images(spark, f"{scratch}/images")
    assert sorted(os.path.basename(r["path"]) for r in imgs.collect()) == ["a.png", "b.PNG"]
    listing = files.list_images(spark, f"{scratch}/images")
    assert "content" not in listing.columns and listing.count() == 2
    plan = listing._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<path:string,modificationTime:timestamp,length:bigint>" in plan


def test_caption_json_lines(spark, scratch):
    with open(f"{scratch}/captions.jsonl", "w") as fh:
        fh.write('{"image_id": 7, "hdfs_path": "p/7.png", "caption": "clear"}\n')
        fh.write('{"image_id": "8.png", "hdfs_path": "p/8.png", "caption": null, "extra": 1}\n')
    rows = files.read_caption_json(spark, f"{scratch}/captions.jsonl").orderBy("hdfs_path").collect()
    assert [r["hdfs_path"] for r in rows] == ["p/7.png", "p/8.png"]
    assert rows[1]["caption"] is None
