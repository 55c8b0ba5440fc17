"""The ``.warc.zst`` container format: a dictionary frame, then one Zstandard frame per record."""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import zstandard

# Magic numbers from the Zstandard format (RFC 8878) and its WARC extension.
_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D

_SKIPPABLE_HEADER_BYTES = 8
_MAX_FRAME_HEADER_BYTES = 18
_BLOCK_HEADER_BYTES = 3
_RLE_BLOCK_TYPE = 1
_CHECKSUM_BYTES = 4

_DICTIONARY_BYTES = 2**15
_TRAINING_BYTES = 2**20
_READ_BYTES = 2**17


class Frame(NamedTuple):
    """A frame's location in its archive, with either its decompressed content or an error."""

    offset: int
    size: int
    content: bytes | None
    error: str | None = None


def compress_archives(records: Iterable[bytes], archive_bytes: int) -> Iterator[bytes]:
    """Compress records into archives, rolling over to a new one on reaching ``archive_bytes``.

    Each archive starts with a dictionary trained on the first records, unless there are too few
    records to train one.
    """
    records = iter(records)
    samples = []
    sample_bytes = 0
    while (
        sample_bytes < _TRAINING_BYTES and (record := next(records, None)) is not None
    ):
        samples.append(record)
        sample_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8)
        compressed_dict = zstandard.compress(dictionary.as_bytes())
        dictionary_frame = (
            struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(compressed_dict))
            + compressed_dict
        )
    except zstandard.ZstdError:
        dictionary, dictionary_frame = None, b""

    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    frames = bytearray()
    for record in chain(samples, records):
        frames += compressor.compress(record)
        if len(frames) >= archive_bytes:
            yield dictionary_frame + frames
            frames.clear()
    if frames:
        yield dictionary_frame + frames


def build_skippable_header(size: int) -> bytes:
    """Build a skippable frame header that makes readers ignore the next ``size`` bytes."""
    return struct.pack("<II", _SKIPPABLE_MAGICS[0], size)


def read_frames(archive: bytes, max_bytes: int) -> Iterator[Frame]:
    """Decompress each frame independently, using the leading dictionary frame if there is one.

    A frame that is corrupt or decompresses to more than ``max_bytes`` is yielded with an error, and
    reading resumes at the next magic number. A corrupt dictionary makes the archive unreadable.
    """
    try:
        decompressor = _build_decompressor(archive, max_bytes)
    except (ValueError, zstandard.ZstdError) as exc:
        yield Frame(0, len(archive), None, f"bad dictionary: {exc}")
        return
    offset = 0
    while offset < len(archive):
        try:
            end = _find_skippable_frame_end(archive, offset)
            if end is None:
                end = _find_frame_end(archive, offset)
                content = _decompress_frame(
                    decompressor, archive[offset:end], max_bytes
                )
                yield Frame(offset, end - offset, content)
        except (ValueError, zstandard.ZstdError) as exc:
            next_offset = archive.find(_FRAME_MAGIC, offset + 1)
            end = len(archive) if next_offset < 0 else next_offset
            yield Frame(offset, end - offset, None, f"bad frame: {exc}")
        offset = end


def _build_decompressor(archive: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    default_decompressor = zstandard.ZstdDecompressor()
    if int.from_bytes(archive[:4], "little") != _DICTIONARY_FRAME_MAGIC:
        return default_decompressor
    dict_data = archive[_SKIPPABLE_HEADER_BYTES : _find_skippable_frame_end(archive, 0)]
    if dict_data.startswith(_FRAME_MAGIC):
        dict_data = _decompress_frame(default_decompressor, dict_data, max_bytes)
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dict_data)
    )


def _find_skippable_frame_end(archive: bytes, offset: int) -> int | None:
    """Return the end offset of the skippable frame at ``offset``, or None if there is none."""
    if int.from_bytes(archive[offset : offset + 4], "little") not in _SKIPPABLE_MAGICS:
        return None
    content_start = offset + _SKIPPABLE_HEADER_BYTES
    return _check_bounds(
        archive,
        content_start + int.from_bytes(archive[offset + 4 : content_start], "little"),
    )


def _find_frame_end(archive: bytes, offset: int) -> int:
    """Return the end offset of a frame, which can only be found by scanning its block headers."""
    header = archive[offset : offset + _MAX_FRAME_HEADER_BYTES]
    has_checksum = zstandard.get_frame_parameters(header).has_checksum
    end = offset + zstandard.frame_header_size(header)
    is_last = False
    while not is_last:
        content_start = _check_bounds(archive, end + _BLOCK_HEADER_BYTES)
        block_header = int.from_bytes(archive[end:content_start], "little")
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        block_size = block_header >> 3
        end = content_start + (1 if block_type == _RLE_BLOCK_TYPE else block_size)
    return _check_bounds(archive, end + _CHECKSUM_BYTES * has_checksum)


def _check_bounds(archive: bytes, end: int) -> int:
    if end > len(archive):
        raise ValueError("cut off")
    return end


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    content = bytearray()
    with decompressor.stream_reader(frame) as reader:
        while chunk := reader.read(_READ_BYTES):
            content += chunk
            if len(content) > max_bytes:
                raise ValueError(f"expands beyond {max_bytes} bytes")
    return bytes(content)
