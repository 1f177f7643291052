"""Read and write uncompressed 16-bit PCM WAV clips."""

import io
import struct
import wave
from typing import BinaryIO, NamedTuple

import numpy as np

# Speech model input format: 16 kHz, mono, 16-bit.
SAMPLE_RATE = 16_000
SAMPLE_BYTES = 2
FULL_SCALE = 32_768

_PCM = 1
_EXTENSIBLE = 0xFFFE


class WavHeader(NamedTuple):
    """WAV format metadata. ``n_samples`` is per channel and ``data_start`` is a byte offset."""

    sample_rate: int
    channels: int
    n_samples: int
    data_start: int


def _parse_pcm_format(chunk: bytes) -> tuple[int, int] | None:
    if len(chunk) < 16:
        return None
    encoding, channels, rate, _, _, bit_depth = struct.unpack_from("<HHiIHH", chunk)
    if encoding == _EXTENSIBLE:
        encoding = int.from_bytes(chunk[24:26], "little")
    is_supported = (
        encoding == _PCM and bit_depth == 8 * SAMPLE_BYTES and rate > 0 and channels > 0
    )
    return (rate, channels) if is_supported else None


def read_header(clip: BinaryIO) -> WavHeader | None:
    """Parse only the WAV header. Returns None if the clip is truncated or unsupported."""
    file_size = clip.seek(0, io.SEEK_END)
    clip.seek(0)
    riff_header = clip.read(12)
    if riff_header[:4] != b"RIFF" or riff_header[8:] != b"WAVE":
        return None
    offset, pcm_format = 12, None
    while offset + 8 <= file_size:
        clip.seek(offset)
        chunk_id, chunk_size = struct.unpack("<4sI", clip.read(8))
        offset += 8
        if chunk_id == b"fmt ":
            pcm_format = _parse_pcm_format(clip.read(min(chunk_size, 26)))
        elif chunk_id == b"data":
            if pcm_format is None or offset + chunk_size > file_size:
                return None
            rate, channels = pcm_format
            return WavHeader(
                rate, channels, chunk_size // (SAMPLE_BYTES * channels), offset
            )
        offset += chunk_size + chunk_size % 2
    return None


def decode(content: bytes | None) -> tuple[WavHeader, np.ndarray] | None:
    """Return a clip's header and its samples downmixed to mono, or None if it is unreadable."""
    header = read_header(io.BytesIO(content or b""))
    if header is None:
        return None
    samples = np.frombuffer(
        content, "<i2", header.n_samples * header.channels, header.data_start
    )
    return header, samples.reshape(-1, header.channels).mean(axis=1)


def quantize(samples: np.ndarray) -> np.ndarray:
    """Round and clip samples to 16-bit integers."""
    return np.clip(np.rint(samples), -FULL_SCALE, FULL_SCALE - 1).astype("<i2")


def encode(samples: np.ndarray) -> bytes:
    """Encode samples as a 16 kHz mono WAV file."""
    buffer = io.BytesIO()
    with wave.open(buffer, "wb") as writer:
        writer.setparams((1, SAMPLE_BYTES, SAMPLE_RATE, len(samples), "NONE", ""))
        writer.writeframes(quantize(samples).tobytes())
    return buffer.getvalue()
