"""Signal processing for one mono clip: resampling, tempo change and log-mel features."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from callsift.functions.wav import FULL_SCALE, SAMPLE_RATE

# Speech model input: 80 mel bands by 3,000 frames, with a 25 ms window and a 10 ms hop.
MEL_BANDS = 80
N_FRAMES = 3_000
FRAME_LENGTH = 400
FRAME_STEP = 160

# WSOLA overlap-adds 32 ms frames, shifting each by up to 10 ms to align with the previous frame.
_WSOLA_FRAME_LENGTH = 512
_WSOLA_SEARCH_RADIUS = 160


def _periodic_hann(length: int) -> np.ndarray:
    return np.hanning(length + 1)[:-1]


def rms(samples: np.ndarray) -> float | None:
    """Return the root mean square as a fraction of full scale, or None for an empty clip."""
    return (
        float(np.sqrt(np.mean((samples / FULL_SCALE) ** 2))) if len(samples) else None
    )


def resample(samples: np.ndarray, source_rate: int) -> np.ndarray:
    """Resample to 16 kHz by truncating or zero-padding the spectrum, which avoids aliasing."""
    if source_rate == SAMPLE_RATE or not len(samples):
        return samples
    length = max(1, round(len(samples) * SAMPLE_RATE / source_rate))
    spectrum = np.fft.rfft(samples, norm="forward")
    if length > len(samples) and len(samples) % 2 == 0:
        spectrum[-1] /= 2
    return np.fft.irfft(spectrum, length, norm="forward")


def change_tempo(samples: np.ndarray, tempo: float) -> np.ndarray:
    """Scale speed by ``tempo``, preserving pitch, with waveform-similarity overlap-add (WSOLA)."""
    length = round(len(samples) / tempo)
    hop = _WSOLA_FRAME_LENGTH // 2
    window = _periodic_hann(_WSOLA_FRAME_LENGTH)
    source = np.pad(
        samples,
        (
            hop + _WSOLA_SEARCH_RADIUS,
            int(_WSOLA_FRAME_LENGTH * (tempo + 2)) + 2 * _WSOLA_SEARCH_RADIUS,
        ),
    )
    output = np.zeros(length + 2 * _WSOLA_FRAME_LENGTH)
    start = _WSOLA_SEARCH_RADIUS
    for position in range(0, length + hop, hop):
        output[position : position + _WSOLA_FRAME_LENGTH] += (
            window * source[start : start + _WSOLA_FRAME_LENGTH]
        )
        continuation = source[start + hop : start + hop + _WSOLA_FRAME_LENGTH]
        search_start = round((position + hop) * tempo)
        search_region = source[
            search_start : search_start + _WSOLA_FRAME_LENGTH + 2 * _WSOLA_SEARCH_RADIUS
        ]
        start = search_start + int(np.correlate(search_region, continuation).argmax())
    return output[hop : hop + length]


def mel_filters() -> np.ndarray:
    """Return triangular filters of unit area, evenly spaced on the Slaney scale up to 8 kHz."""
    # The scale is linear up to 1,000 Hz (15 mel); above that, 27 mel span a factor of 6.4.
    mels = np.linspace(
        0, 15 + 27 * np.log(SAMPLE_RATE / 2 / 1000) / np.log(6.4), MEL_BANDS + 2
    )
    band_edges = 1000 * np.where(mels < 15, mels / 15, 6.4 ** ((mels - 15) / 27))
    fft_freqs = np.fft.rfftfreq(FRAME_LENGTH, 1 / SAMPLE_RATE)
    return np.array(
        [
            np.interp(fft_freqs, (low, peak, high), (0, 2 / (high - low), 0))
            for low, peak, high in sliding_window_view(band_edges, 3)
        ]
    )


def mel_levels(samples: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Return the log10 mel power spectrogram of a full 16 kHz clip, shaped (bands, frames)."""
    padded = np.pad(samples / FULL_SCALE, FRAME_LENGTH // 2, "reflect")
    frames = sliding_window_view(padded, FRAME_LENGTH)[::FRAME_STEP]
    window = _periodic_hann(FRAME_LENGTH)
    split_indices = range(N_FRAMES, len(frames), N_FRAMES)
    spectra = (
        np.abs(np.fft.rfft(block * window)) ** 2
        for block in np.split(frames, split_indices)
    )
    return np.log10(
        np.maximum(np.hstack([filters @ power.T for power in spectra]), 1e-10)
    )


def log_mel_frames(samples: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Return (frames, bands) log-mel features for a 16 kHz clip of any length."""
    log_spec = mel_levels(np.pad(samples, (0, 2 * FRAME_LENGTH)), filters).T
    return ((np.maximum(log_spec, log_spec.max() - 8) + 4) / 4).astype("<f4")


def log_mel(samples: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Return (bands, frames) log-mel features for a 16 kHz clip, padded or truncated to 30 s."""
    # Skip the FFT for frames that contain only padding, since they are silent.
    padded = np.pad(samples, (0, 2 * FRAME_LENGTH))[: N_FRAMES * FRAME_STEP]
    log_spec = mel_levels(padded, filters)[:, :N_FRAMES]
    floor = max(log_spec.max() - 8, -10)
    features = np.full((MEL_BANDS, N_FRAMES), (floor + 4) / 4, "<f4")
    features[:, : log_spec.shape[1]] = (np.maximum(log_spec, floor) + 4) / 4
    return features
