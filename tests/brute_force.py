"""Brute-force Python reference implementations of logic that is hard to express in SQL."""

import csv
import re
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from tests.builders import load


def amount(text: str | None) -> Decimal | None:
    if not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text or ""
    ):
        return None
    if abs(Decimal(text)) >= Decimal("9999999999.995"):
        return None
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)


def time(text: str | None) -> datetime | None:
    try:
        parsed = datetime.fromisoformat(text or "")
    except ValueError:
        return None
    return parsed if len(text) == 19 and str(parsed) == text else None


def typed(row: dict) -> dict:
    return dict(
        row,
        txn_amount=amount(row["txn_amount"]),
        txn_datetime=time(row["txn_datetime"]),
    )


def transactions(data_dir: str) -> list[dict]:
    return [typed(row) for row in load(data_dir, "card_txns")]


def fields(line: str) -> list[str | None]:
    return [
        value or None
        for value in next(csv.reader([line], escapechar="\\", doublequote=False))
    ]


def data_files(data_dir: str):
    """Yield the path, job ID, header columns and non-blank data lines of each data file."""
    files = defaultdict(dict)
    for row in load(data_dir, "landing_lines"):
        files[row["file_path"]][row["line_no"]] = row["line_text"]
    for path, lines in files.items():
        *_, parent_dir, filename = path.split("/")
        if (
            parent_dir.startswith("job_id=")
            and filename.endswith(".csv")
            and filename[0] not in "_."
        ):
            header = lines[1].split(",") if 1 in lines else []
            body = {
                line_no: text
                for line_no, text in lines.items()
                if line_no > 1 and text.strip(" ")
            }
            yield path, parent_dir.removeprefix("job_id="), header, body


def records(header: list[str], body: dict[int, str]) -> list[dict]:
    rows = map(fields, body.values())
    return [typed(dict(zip(header, row))) for row in rows if len(row) == len(header)]


def edit_distance(source: str, target: str) -> int:
    distances = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_distances, distances = distances, [i]
        for j, target_char in enumerate(target):
            substitution_cost = prev_distances[j] + (source_char != target_char)
            distances.append(
                min(substitution_cost, prev_distances[j + 1] + 1, distances[-1] + 1)
            )
    return distances[-1]


def build_adjacency(memberships) -> dict[str, set[str]]:
    """Map each node to all nodes that share a link with it, including itself."""
    nodes_by_link = defaultdict(set)
    for node, link in memberships:
        nodes_by_link[link].add(node)
    adjacency = defaultdict(set)
    for nodes in nodes_by_link.values():
        for node in nodes:
            adjacency[node] |= nodes
    return adjacency


def shortest_path_lengths(start: str, adjacency: dict[str, set[str]]) -> dict[str, int]:
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in adjacency[node] - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


def page_rank(
    edges: set[tuple], seeds: set, iterations: int, restart: float
) -> list[tuple]:
    """Return each link with its degree and personalized PageRank in the node-link graph."""
    adjacency = defaultdict(set)
    for node, link in edges:
        adjacency["node", node].add(("link", link))
        adjacency["link", link].add(("node", node))
    seed_keys = {("node", seed) for seed in seeds} & adjacency.keys()
    scores = personalization = {
        key: 1 / len(seed_keys) if key in seed_keys else 0.0 for key in adjacency
    }
    for _ in range(iterations):
        scores = {
            key: restart * personalization[key]
            + (1 - restart) * sum(scores[n] / len(adjacency[n]) for n in neighbors)
            for key, neighbors in adjacency.items()
        }
    return [
        (key[1], len(adjacency[key]), scores[key])
        for key in adjacency
        if key[0] == "link"
    ]


def area_under_roc(labels: list[bool], scores: list[float]) -> float:
    counts_by_score = defaultdict(lambda: [0, 0])
    for label, score in zip(labels, scores):
        counts_by_score[score][label] += 1
    u_statistic = cumulative_negatives = 0
    for _, (negatives, positives) in sorted(counts_by_score.items()):
        u_statistic += positives * (cumulative_negatives + negatives / 2)
        cumulative_negatives += negatives
    return u_statistic / (cumulative_negatives * sum(labels))
