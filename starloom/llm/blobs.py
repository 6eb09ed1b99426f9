"""Write and memory-map NumPy arrays on storage shared by all executors."""

from __future__ import annotations

from uuid import uuid4

import numpy as np
from pyarrow import fs


def write_array(uri: str, array: np.ndarray) -> None:
    """Write a ``.npy`` file atomically so that task retries are safe."""
    filesystem, path = _locate(uri)
    temp_path = f"{path}.{uuid4().hex}.pending"
    with filesystem.open_output_stream(temp_path) as stream:
        np.lib.format.write_array(stream, array, version=(1, 0))
    filesystem.move(temp_path, path)


def map_array(uri: str) -> np.ndarray:
    """Return a read-only view of a ``.npy`` file, memory-mapped if mounted locally, else downloaded."""
    filesystem, path = _locate(uri)
    with filesystem.open_input_file(path) as stream:
        np.lib.format.read_magic(stream)
        shape, _, dtype = np.lib.format.read_array_header_1_0(stream)
        return np.frombuffer(stream.read_buffer(), dtype).reshape(shape)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
