"""Pure-Python reference implementations of the library's operations, written for readability over speed."""

import csv
import io
import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import datetime
from itertools import pairwise, permutations

PLACEHOLDERS = {None, "", "[]", "nan", "None", "Unknown", "N/A", "<NA>"}
NULL_CELLS = {"", "NA", "N/A", "n/a", "<NA>", "None", "nan", "NaN", "null", "NULL"}

csv.field_size_limit(1 << 30)


def deduplicate_keep_first(rows: Iterable[dict], *key_cols: str) -> list[dict]:
    first_by_key: dict[tuple, dict] = {}
    for row in rows:
        first_by_key.setdefault(tuple(row.get(name) for name in key_cols), row)
    return list(first_by_key.values())


def split_csv(content: str) -> list[list[str]] | None:
    """Return the cells of each record, or None if a quote is unterminated."""
    # Append a sentinel line to detect an unterminated quote, which would consume it.
    reader = csv.reader(
        io.StringIO(content.removeprefix("\ufeff") + "\n\x01", newline="")
    )
    *lines, sentinel = [cells for cells in reader if cells]
    return lines if sentinel == ["\x01"] else None


def parse_csv(content: str) -> tuple[str, list[str], list[dict]]:
    """Return the parse status, header and records of a CSV file."""
    lines = split_csv(content)
    if lines is None or any(len(cells) > len(lines[0]) for cells in lines):
        return "unreadable", [], []
    if not lines:
        return "no_header", [], []
    header, *data_lines = lines
    rows = [
        {
            name: cell
            for name, cell in zip(header, cells, strict=False)
            if cell not in NULL_CELLS
        }
        for cells in data_lines
    ]
    return "ok" if rows else "no_records", header, rows


def parse_run_timestamp(path: str) -> datetime | None:
    match = re.search(r"/scraps/(\d\d-\d\d-\d{4}/ofertas_it_\d\d-\d\d)\.csv\Z", path)
    try:
        return match and datetime.strptime(match[1], "%d-%m-%Y/ofertas_it_%H-%M")
    except ValueError:
        return None


def mentions(text: str | None, terms: set[str]) -> list[str]:
    tokens = [
        token.rstrip(".!?")
        for token in re.split(r'[\s,;:/()*"]', text or "", flags=re.ASCII)
    ]
    return sorted(
        {token.lower() if len(token) > 2 else token for token in tokens} & terms
    )


def components(edges: Iterable[tuple]) -> list[set]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    connected_components = []
    unvisited = set(neighbours)
    while unvisited:
        members = frontier = {unvisited.pop()}
        while frontier:
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - members
            members = members | frontier
        unvisited -= members
        connected_components.append(members)
    return connected_components


def page_rank(tech_stacks: Iterable[list[str]]) -> list[tuple[str, int, float]]:
    weights = defaultdict(Counter)
    for stack in tech_stacks:
        for a, b in permutations(stack, 2):
            weights[a][b] += 1
    total_weights = {term: edges.total() for term, edges in weights.items()}
    scores = {term: 1 / len(weights) for term in weights}
    for _ in range(200):
        scores = {
            term: 0.15 / len(weights)
            + 0.85
            * sum(
                scores[neighbour] * edges[neighbour] / total_weights[neighbour]
                for neighbour in edges
            )
            for term, edges in weights.items()
        }
    return [(term, len(weights[term]), score) for term, score in scores.items()]


def _ring_contains_point(ring: list, x: float, y: float) -> bool:
    winding_number = 0
    for (x1, y1), (x2, y2) in pairwise(ring):
        cross_product = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
        winding_number += (y1 <= y < y2 and cross_product > 0) - (
            y2 <= y < y1 and cross_product < 0
        )
    return winding_number != 0


def find_province(features: Iterable[str], x: float, y: float) -> str:
    for feature_json in features:
        try:
            feature = json.loads(feature_json)
            name, polygons = (
                feature["properties"]["name"],
                feature["geometry"]["coordinates"],
            )
        except (ValueError, KeyError, TypeError):
            continue
        for exterior, *holes in polygons if isinstance(name, str) else []:
            if _ring_contains_point(exterior, x, y) and not any(
                _ring_contains_point(hole, x, y) for hole in holes
            ):
                return name
    return "(outside)"
