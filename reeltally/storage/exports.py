"""Export a warehouse table as a flat Parquet folder, for consumers that read it by path.

Each file name encodes its partition, that partition's fingerprint and its file count. A directory
listing is therefore enough to detect stale partitions, even after an interrupted export.
"""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from uuid import uuid4

from reeltally.model import Table
from reeltally.storage.files import FileSystem
from reeltally.storage.warehouse import PARTITION, Warehouse, partition_name

# A schema-only file, so that an empty table is still readable.
_COLUMNS = "columns"


def export_table(warehouse: Warehouse, source: Table, target: Table) -> str:
    """Sync the `target` folder with the latest commit of `source` and return its path.

    Only changed partitions are written. They are fully staged before any file is swapped, but
    the swap is not atomic: a reader that lists the folder during the renames can miss files.
    Nothing is deleted: obsolete files are archived under `_exports`.
    """
    snapshot = warehouse.snapshot()
    fs = FileSystem(warehouse.spark, warehouse.root)
    fingerprints = {
        name: _partition_fingerprint(name, folders)
        for name, folders in snapshot.folders(source).items()
    }
    fingerprints[_COLUMNS] = _partition_fingerprint(
        _COLUMNS, [target.schema.simpleString()]
    )
    existing_files = defaultdict(list)
    for file in fs.names_in(target.folder) if fs.exists(target.folder) else ():
        existing_files[file.rpartition("@")[0]].append(file)
    stale = {
        name
        for name, fingerprint in fingerprints.items()
        if set(existing_files[name])
        != set(_file_names(fingerprint, len(existing_files[name]) or 1))
    }

    staging_dir = f"_exports/{target.name}/{snapshot.version:06d}-{uuid4().hex[:12]}"
    if partitions := stale - {_COLUMNS}:
        df = snapshot.read(source, partitions)
        df = df.select(*target.schema.names, partition_name(source).alias(PARTITION))
        writer = df.hint("rebalance", PARTITION).write
        writer.partitionBy(PARTITION).parquet(f"{fs.root}/{staging_dir}")
    if _COLUMNS in stale:
        empty_df = target.conform(snapshot.read(source, ()))
        empty_df.write.parquet(f"{fs.root}/{staging_dir}/{PARTITION}={_COLUMNS}")

    for name in sorted(stale | (existing_files.keys() - fingerprints.keys())):
        for file in existing_files[name]:
            fs.move(f"{target.folder}/{file}", f"{staging_dir}/replaced/{file}")
        if name in stale:
            folder = f"{staging_dir}/{PARTITION}={name}"
            staged = [file for file in fs.names_in(folder) if file.endswith(".parquet")]
            for file, new_name in zip(
                staged, _file_names(fingerprints[name], len(staged))
            ):
                fs.move(f"{folder}/{file}", f"{target.folder}/{new_name}")
    return f"{fs.root}/{target.folder}"


def _partition_fingerprint(partition: str, contents: list[str]) -> str:
    return f"{partition}@{sha256(' '.join(contents).encode()).hexdigest()[:16]}"


def _file_names(fingerprint: str, count: int) -> list[str]:
    return [
        f"{fingerprint}-{number}-of-{count}.parquet" for number in range(1, count + 1)
    ]
