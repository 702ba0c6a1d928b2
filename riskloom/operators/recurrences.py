"""Indicators in which each day builds on the one before, as steps of the series pass."""

import math

import numpy as np

from riskloom.operators.series import SeriesBatch, Step

# A price must pass a level by more than this to count, so that rounding noise triggers nothing.
TOLERANCE = 1e-9

_ROWS_PER_SLICE = 1024


def _linear_scan(keep: np.ndarray, add: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Solve ``y[t] = keep[t] * y[t-1] + add[t]`` within each series, by doubling (Hillis and Steele, 1986)."""
    keep = keep.astype(float)
    total = add.astype(float)
    reach, longest = 1, position.max()
    while reach <= longest:
        same_series = position[reach:] >= reach
        total[reach:] += np.where(same_series, keep[reach:] * total[:-reach], 0.0)
        keep[reach:] = keep[reach:] * keep[:-reach]
        reach *= 2
    return total


def _seeded_scan(
    keep: np.ndarray, add: np.ndarray, series: SeriesBatch, seed: np.ndarray
) -> np.ndarray:
    """The scan, set to ``seed`` on the rows where that isn't NaN."""
    seeded = ~np.isnan(seed)
    return _linear_scan(
        np.where(seeded, 0.0, keep), np.where(seeded, seed, add), series.position
    )


def _exponential_average(
    values: np.ndarray, series: SeriesBatch, weight: float, warm_up: int, name: str
) -> np.ndarray:
    """Starts at the first known value, rests at missing ones and is NaN until ``warm_up`` are known.

    A row with a seed for ``name`` takes that value and ends the warm-up.
    """
    known, seed = ~np.isnan(values), series.seed(name)
    credit = known + warm_up * ~np.isnan(seed)
    count = np.cumsum(credit)
    seen = count - (count - credit)[np.arange(len(values)) - series.position]
    share = np.where(known, np.where(seen == 1, 1.0, weight), 0.0)
    average = _seeded_scan(
        1 - share, np.where(known, share * values, 0.0), series, seed
    )
    return np.where(seen >= warm_up, average, np.nan)


def rsi(period: int = 14) -> Step:
    """Wilder's relative strength index of ``change``, as ``rsi_<period>``; 100 while there is no fall."""

    def compute(series: SeriesBatch) -> tuple[np.ndarray, ...]:
        rise, fall = (
            _exponential_average(
                np.maximum(move, 0.0), series, 1 / period, period, name
            )
            for name, move in (
                ("mean_rise", series["change"]),
                ("mean_fall", -series["change"]),
            )
        )
        return (
            np.divide(
                100 * rise, rise + fall, out=np.full(len(rise), 100.0), where=fall != 0
            ),
            rise,
            fall,
        )

    return Step(f"rsi_{period} double", compute, "mean_rise double, mean_fall double")


def macd(fast: int = 12, slow: int = 26, signal: int = 9) -> Step:
    """Fast minus slow average of ``close``, its own average, and the distance between the two."""

    def compute(series: SeriesBatch) -> tuple[np.ndarray, ...]:
        def average(values: np.ndarray, span: int, name: str) -> np.ndarray:
            return _exponential_average(values, series, 2 / (span + 1), span, name)

        means = average(series["close"], fast, "fast_mean"), average(
            series["close"], slow, "slow_mean"
        )
        line = np.subtract(*means)
        trigger = average(line, signal, "macd_signal")
        return line, trigger, line - trigger, *means

    return Step(
        "macd double, macd_signal double, macd_diff double",
        compute,
        "fast_mean double, slow_mean double",
    )


def atr(period: int = 14, name: str = "atr") -> Step:
    """Wilder's average of ``true_range``: 0 while it warms up, null for a series shorter than the period."""

    def compute(series: SeriesBatch) -> tuple[np.ndarray]:
        # Keeping everything over the first period makes the scan start from the plain mean.
        keep = np.where(series.position < period, 1.0, (period - 1) / period)
        average = _seeded_scan(
            keep, series["true_range"] / period, series, series.seed(name)
        )
        average[series.position < period - 1] = 0.0
        average[series.length < period] = np.nan
        return (average,)

    return Step(f"{name} double", compute)


def trailing_stop(multiple: float = 2.0) -> Step:
    """A stop that ratchets up ``multiple`` times ``atr`` under ``close`` and starts a new leg when hit.

    Rows without a close or a positive range are passed over and get a null level.
    """

    def compute(series: SeriesBatch) -> tuple[np.ndarray, ...]:
        close, spread = series["close"], series["atr"]
        rows = np.flatnonzero((spread > 0) & ~np.isnan(close))
        tickers = rows - series.position[rows]
        days = zip(
            *(part.tolist() for part in (rows, tickers, close[rows], spread[rows])),
            strict=True,
        )
        levels = np.full(len(close), np.nan)
        hits = np.zeros(len(close), bool)
        legs = np.zeros(len(close), int)
        current, level, leg = None, -math.inf, 1
        for row, ticker, price, width in days:
            if ticker != current:
                current, level, leg = ticker, -math.inf, 1
            if level - price > TOLERANCE:
                hits[row], level, leg = True, -math.inf, leg + 1
            level = max(level, price - multiple * width)
            levels[row], legs[row] = level, leg
        return levels, hits, legs

    return Step("stop_level double, stopped_out boolean, leg int", compute)


def loss_tail(window: int, one_in: int) -> Step:
    """The worst of every ``one_in`` known ``returns_1d`` in a trailing window: their edge and their mean.

    A window frame could do this, but would copy and sort the frame again for each row.
    """
    deepest = math.ceil(window / one_in)
    rows_back = np.arange(window)[::-1]

    def tail_of(frames: np.ndarray, position: np.ndarray) -> tuple[np.ndarray, ...]:
        frames = np.where(rows_back <= position[:, None], frames, np.inf)
        known = np.count_nonzero(frames < np.inf, axis=1)
        depth = np.maximum(-(-known // one_in), 1)
        worst = np.sort(np.partition(frames, deepest - 1, axis=1)[:, :deepest], axis=1)
        edge = np.arange(len(frames)), depth - 1
        return known, worst[edge], np.cumsum(worst, axis=1)[edge] / depth

    def compute(series: SeriesBatch) -> tuple[np.ndarray, ...]:
        padded = np.concatenate([np.full(window - 1, np.nan), series["returns_1d"]])
        frames = np.lib.stride_tricks.sliding_window_view(
            np.where(np.isnan(padded), np.inf, padded), window
        )
        cuts = [
            slice(start, start + _ROWS_PER_SLICE)
            for start in range(0, len(frames), _ROWS_PER_SLICE)
        ]
        parts = [tail_of(frames[cut], series.position[cut]) for cut in cuts]
        return tuple(np.concatenate(column) for column in zip(*parts, strict=True))

    return Step("num_returns int, tail_edge double, tail_mean double", compute)
