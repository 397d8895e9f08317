"""Brute-force reference implementations for results that are hard to express in SQL."""

from __future__ import annotations

import csv
import io
import math
import re
import zipfile
from statistics import fmean, stdev

import numpy as np
import pandas as pd


def trimmed_scores(
    values: list[float], max_iterations: int = 10
) -> list[tuple[bool, float]]:
    """Return each value's inlier flag and z-score against an iteratively sigma-clipped baseline."""

    def compute_z_scores(baseline: list[float]) -> dict[float, float]:
        if len(set(baseline)) == 1:
            return dict.fromkeys(values, 0.0)
        mean, stddev = fmean(baseline), stdev(baseline)
        return {value: (value - mean) / stddev for value in values}

    baseline = list(values)
    for _ in range(max_iterations):
        z_scores = compute_z_scores(baseline)
        baseline = [value for value in baseline if abs(round(z_scores[value], 9)) <= 3]
    z_scores, inliers = compute_z_scores(baseline), set(baseline)
    return [(value in inliers, z_scores[value]) for value in values]


def nearest_site(origin: tuple, sites: list[tuple]) -> tuple:
    """Return the ID and haversine distance in km of the nearest (id, latitude, longitude) site."""

    def haversine_km(site: tuple) -> float:
        lat, lon, site_lat, site_lon = map(math.radians, (*origin, *site[1:]))
        lon_term = (
            math.cos(lat) * math.cos(site_lat) * math.sin((site_lon - lon) / 2) ** 2
        )
        return (
            2
            * 6371
            * math.asin(math.sqrt(math.sin((site_lat - lat) / 2) ** 2 + lon_term))
        )

    valid_sites = [site for site in sites if None not in site]
    if None in origin or not valid_sites:
        return None, None
    nearest = min(valid_sites, key=lambda site: (round(haversine_km(site), 6), site[0]))
    return nearest[0], haversine_km(nearest)


def assert_is_margin_fit(rows: list[tuple]) -> None:
    """Assert that ``expected`` matches the marginal totals and is log-additive in unit and period.

    These two conditions uniquely determine the fit. Rows are (unit, period, value, expected).
    """
    panel = pd.DataFrame(rows, columns=["unit", "period", "value", "expected"])
    for margin in ("unit", "period"):
        totals = panel.groupby(margin)[["value", "expected"]].sum()
        np.testing.assert_allclose(totals["expected"], totals["value"], rtol=1e-8)
    dummies = pd.get_dummies(panel[["unit", "period"]].astype(str)).to_numpy(float)
    log_expected = np.log(panel["expected"].to_numpy())
    np.testing.assert_allclose(
        dummies @ np.linalg.lstsq(dummies, log_expected)[0], log_expected, atol=1e-8
    )


def split_text_lines(text: str) -> list[str]:
    """Split on LF or CRLF. A trailing newline does not add an empty line."""
    lines = re.split(r"\r?\n", text)
    return lines[:-1] if lines[-1] == "" else lines


def parse_csv_text(
    text: str, separator: str = ","
) -> tuple[list[str], list[list[str]]]:
    """Parse CSV text into a header and a list of records."""
    lines = filter(
        None, split_text_lines(text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    )
    rows = [next(csv.reader([line], delimiter=separator)) for line in lines]
    return (rows[0], rows[1:]) if rows else ([], [])


def field(header: list[str], record: list[str], name: str) -> str | None:
    """Return the value of the first column with this name, or ``None`` if missing or empty."""
    index = header.index(name) if name in header else len(record)
    return record[index] or None if index < len(record) else None


def read_archive_member(
    zip_bytes: bytes, target: str, match_suffix: bool
) -> tuple[str, str] | None:
    """Return the name and text of the ZIP member matching ``target``, preferring an exact match."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes))
    except zipfile.BadZipFile:
        return None
    pattern = (".*" if match_suffix else "") + re.escape(target)
    matches = [
        name for name in archive.namelist() if re.fullmatch(pattern, name.lower())
    ]
    if not matches:
        return None
    name = target if target in matches else matches[0]
    return name, archive.read(name).decode("latin-1")
