"""Row-by-row Python reference implementations for jobs whose expected output cannot be expressed in SQL.

Each public function is named after its job and takes the directory containing the input tables.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import json
import math
import re
import struct
import sys
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np

from tests.support import read_table_rows

UNREACHABLE = sys.float_info.max


def _read_topic(data_dir, topic):
    return sorted(
        (
            row
            for row in read_table_rows(data_dir, "topic_records")
            if row["topic"] == topic
        ),
        key=lambda row: row["seq"],
    )


def _parse_json_object(data):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(data.decode(), parse_constant=reject_constant)
    except (AttributeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _get_json_string(document, *path):
    for key in path:
        document = document.get(key) if isinstance(document, dict) else None
    return document if isinstance(document, str) else None


def _extract_log_fields(document):
    timestamp = _get_json_string(document, "timestamp") or ""
    try:
        event_time = datetime.fromisoformat(
            re.fullmatch(
                r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?)Z", timestamp, re.ASCII
            )[1]
        )
    except (TypeError, ValueError):
        event_time = None
    return (
        event_time,
        _get_json_string(document, "user"),
        _get_json_string(document, "event", "type"),
        _get_json_string(document, "event", "message"),
    )


def decode_json_messages(data_dir):
    for row in _read_topic(data_dir, "app_log"):
        document = _parse_json_object(row["payload"])
        if document is None:
            status = "tombstone" if row["payload"] is None else "malformed"
        else:
            status = (
                "ok"
                if {"timestamp", "user", "event"} <= document.keys()
                else "incomplete"
            )
        host = _get_json_string(_parse_json_object(row["msg_key"]), "host")
        yield row["seq"], row["partition_no"], row[
            "offset_no"
        ], host, status, *_extract_log_fields(document)


def json_log_normalize(data_dir):
    counts, max_event_time = Counter(), None
    for row in _read_topic(data_dir, "app_log"):
        event_time, user, _, message = _extract_log_fields(
            _parse_json_object(row["payload"])
        )
        if event_time is None:
            continue
        hour = event_time.replace(minute=0, second=0, microsecond=0)
        is_late = max_event_time is not None and hour + timedelta(
            hours=1, milliseconds=-1
        ) <= max_event_time - timedelta(seconds=2)
        max_event_time = max(max_event_time or event_time, event_time)
        if not is_late and user is not None and message is not None:
            counts[hour, user, message.replace(" is ", " was ")] += 1
    return [(*key, count) for key, count in counts.items()]


def state_machine_alerts(data_dir):
    transitions = {
        "INITIAL": {"a": "W", "c": "X"},
        "W": {"b": "Y"},
        "X": {"b": "Y", "d": "Z"},
        "Y": {"e": "Z"},
        "Z": {"g": "INITIAL"},
    }
    states = defaultdict(lambda: "INITIAL")
    for row in _read_topic(data_dir, "net_events"):
        if len(row["payload"] or b"") != 8:
            continue
        address, event_code = struct.unpack("<4sI", row["payload"])
        if event_code > 6:
            continue
        event = chr(ord("a") + event_code)
        if event in transitions[states[address]]:
            states[address] = transitions[states[address]][event]
        else:
            yield row["seq"], ".".join(map(str, reversed(address))), states[
                address
            ], event


def _read_avro_string(data):
    varint_size = next(i for i, byte in enumerate(data, start=1) if byte < 128)
    length, is_negative = divmod(
        sum((byte & 127) << 7 * i for i, byte in enumerate(data[:varint_size])), 2
    )
    if is_negative or varint_size + length > len(data):
        raise ValueError("cut off")
    return (
        data[varint_size : varint_size + length].decode(),
        data[varint_size + length :],
    )


def avro_user_relay(data_dir):
    for row in _read_topic(data_dir, "user_avro"):
        header = (row["payload"] or b"")[:5]
        remaining = (row["payload"] or b"")[5:]
        values = []
        try:
            for _ in range(3):
                value, remaining = _read_avro_string(remaining)
                values.append(value)
        except (ValueError, StopIteration):
            continue
        if header == b"\0\0\0\0\1" and remaining == b"\0":
            yield row["seq"], *values, "meeting"


def late_session_revisions(
    data_dir, gap=timedelta(minutes=1), watermark_delay=timedelta(milliseconds=100)
):
    events = sorted(
        (row["seq"], row["visitor_id"], row["ts"])
        for row in read_table_rows(data_dir, "site_events")
    )
    sessions_by_visitor, emit_cutoff = defaultdict(list), datetime.min
    for seq, visitor_id, event_time in (event for event in events if None not in event):
        overlapping = [
            old
            for old in sessions_by_visitor[visitor_id]
            if old[2] <= event_time + gap and event_time <= old[3]
        ]
        yield from ((*old, seq) for old in overlapping if old[3] <= emit_cutoff)
        start = min([event_time, *(old[2] for old in overlapping)])
        end = max([event_time + gap, *(old[3] for old in overlapping)])
        merged = (
            seq,
            visitor_id,
            start,
            end,
            1 + sum(old[4] for old in overlapping),
            end <= emit_cutoff,
        )
        sessions_by_visitor[visitor_id] = [
            *(old for old in sessions_by_visitor[visitor_id] if old not in overlapping),
            merged,
        ]
        emit_cutoff = max(
            emit_cutoff, event_time - watermark_delay + timedelta(milliseconds=1)
        )
    yield from (
        (*session, None)
        for sessions in sessions_by_visitor.values()
        for session in sessions
    )


def product_text_functions(data_dir):
    for row in read_table_rows(data_dir, "shop_orders"):
        if row["product"] is None:
            yield row["seq"], *[None] * 9
            continue
        name = row["product"].strip(" ")
        digests = [
            hashlib.new(algorithm, name.encode()).hexdigest()
            for algorithm in ("md5", "sha1", "sha256", "sha512")
        ]
        yield row["seq"], name, name.upper(), len(
            name
        ), f"{row['channel']}:{name[:3]}", "%_" in name, *digests


def _read_directed_graph(data_dir):
    arcs = {
        (row["src"], row["dst"])
        for row in read_table_rows(data_dir, "graph_edges")
        if row["src"] != row["dst"]
    }
    return arcs, set(itertools.chain(*arcs))


def _sum_incoming(arcs, vertices, values):
    sums = dict.fromkeys(vertices, 0.0)
    for src, dst in arcs:
        sums[dst] += values[src]
    return sums


def pagerank(data_dir):
    arcs, vertices = _read_directed_graph(data_dir)
    out_degrees = Counter(src for src, _ in arcs)
    num_vertices = len(vertices)
    scores = {vertex: 1 / num_vertices for vertex in vertices}
    for _ in range(10):
        dangling_mass = sum(
            score for vertex, score in scores.items() if not out_degrees[vertex]
        )
        incoming = _sum_incoming(
            arcs,
            vertices,
            {vertex: scores[vertex] / degree for vertex, degree in out_degrees.items()},
        )
        scores = {
            vertex: 0.15 / num_vertices
            + 0.85 * (incoming[vertex] + dangling_mass / num_vertices)
            for vertex in vertices
        }
    return scores.items()


def delta_pagerank(data_dir):
    arcs, vertices = _read_directed_graph(data_dir)
    out_degrees = Counter(src for src, _ in arcs)
    num_vertices = len(vertices)
    initial_sums = _sum_incoming(
        arcs,
        vertices,
        {
            vertex: 0.85 / (num_vertices * degree)
            for vertex, degree in out_degrees.items()
        },
    )
    scores = {
        vertex: 0.15 / num_vertices + total for vertex, total in initial_sums.items()
    }
    deltas = {vertex: score - 1 / num_vertices for vertex, score in scores.items()}
    for _ in range(100):
        sums = _sum_incoming(
            arcs,
            vertices,
            {
                vertex: 0.85 * deltas[vertex] / degree
                for vertex, degree in out_degrees.items()
            },
        )
        deltas = {
            vertex: total if abs(total) > 0.0001 / num_vertices else 0
            for vertex, total in sums.items()
        }
        scores = {vertex: score + deltas[vertex] for vertex, score in scores.items()}
    return scores.items()


def hits_scores(data_dir):
    def normalize(scores):
        l2_norm = math.hypot(*scores.values())
        return {vertex: score / l2_norm for vertex, score in scores.items()}

    arcs, vertices = _read_directed_graph(data_dir)
    hubs = dict.fromkeys(vertices, 1.0)
    for _ in range(10):
        authorities = normalize(_sum_incoming(arcs, vertices, hubs))
        hubs = normalize(
            _sum_incoming([arc[::-1] for arc in arcs], vertices, authorities)
        )
    return [(vertex, hubs[vertex], authorities[vertex]) for vertex in vertices]


def _read_all_vertices(data_dir):
    vertex_ids = {
        row["vertex_id"] for row in read_table_rows(data_dir, "graph_vertices")
    }
    return vertex_ids | {
        row[endpoint]
        for row in read_table_rows(data_dir, "graph_edges")
        for endpoint in ("src", "dst")
    }


def _build_adjacency_list(edges):
    adjacency = defaultdict(list)
    for src, dst, weight in edges:
        adjacency[src].append((dst, weight))
    return adjacency


def _dijkstra(adjacency, source, initial_cost=0.0):
    costs = {}
    queue = [] if source is None else [(initial_cost, source)]
    while queue:
        cost, vertex = heapq.heappop(queue)
        if vertex not in costs:
            costs[vertex] = cost
            for dst, weight in adjacency[vertex]:
                heapq.heappush(queue, (cost + weight, dst))
    return costs


def _read_weighted_edges(data_dir):
    return [
        (row["src"], row["dst"], row["weight"])
        for row in read_table_rows(data_dir, "graph_edges")
        if row["weight"] is not None
    ]


def connected_components(data_dir):
    arcs, _ = _read_directed_graph(data_dir)
    adjacency = _build_adjacency_list(
        [(*endpoints, 1) for arc in arcs for endpoints in (arc, arc[::-1])]
    )
    visited = set()
    for root in sorted(_read_all_vertices(data_dir)):
        if root not in visited:
            component = _dijkstra(adjacency, root)
            visited.update(component)
            yield from ((vertex, root, len(component)) for vertex in component)


def shortest_paths(data_dir):
    edges = [edge for edge in _read_weighted_edges(data_dir) if edge[2] >= 0]
    source = min((src for src, _, _ in edges), default=None)
    costs = _dijkstra(_build_adjacency_list(edges), source)
    hops = _dijkstra(
        _build_adjacency_list((src, dst, 1) for src, dst, _ in edges), source, 0
    )
    return [
        (vertex, costs.get(vertex, UNREACHABLE), hops.get(vertex))
        for vertex in _read_all_vertices(data_dir)
    ]


def shortest_paths_edge_removal(data_dir):
    edges = [
        (src, dst, weight)
        for src, dst, weight in _read_weighted_edges(data_dir)
        if src != dst and weight > 0
    ]
    source, _, target = min(
        ((src, weight, dst) for src, dst, weight in edges), default=(None, None, None)
    )
    new_costs = _dijkstra(
        _build_adjacency_list(edge for edge in edges if edge[:2] != (source, target)),
        source,
    )
    old_costs = _dijkstra(_build_adjacency_list(edges), source)
    return [
        (
            vertex,
            cost,
            new_costs.get(vertex, UNREACHABLE),
            new_costs.get(vertex, UNREACHABLE) - cost > 1e-9,
        )
        for vertex, cost in old_costs.items()
    ]


def _propagate_labels(arcs, vertices, iterations, own_vote):
    labels = {vertex: vertex for vertex in vertices}
    for _ in range(iterations):
        votes = {vertex: Counter() for vertex in vertices}
        for src, dst in arcs:
            votes[dst][labels[src]] += 1
        for vertex, label in labels.items():
            votes[vertex].setdefault(label, own_vote)
        labels = {
            vertex: max((count, label) for label, count in counts.items())[1]
            for vertex, counts in votes.items()
        }
    return labels.items()


def label_propagation(data_dir):
    return _propagate_labels(*_read_directed_graph(data_dir), iterations=10, own_vote=0)


def music_communities(data_dir):
    lines = [
        row["line_text"]
        for row in read_table_rows(data_dir, "file_lines")
        if row["file_path"].startswith("music/mismatches/")
    ]
    mismatched_songs = {
        match[1]
        for line in lines
        if (match := re.match("ERROR: <([^ <>]+) [^ <>]+>", line))
    }
    listeners_by_song = defaultdict(set)
    for row in read_table_rows(data_dir, "song_plays"):
        if (
            None not in row.values()
            and row["play_count"] > 0
            and row["song"] not in mismatched_songs
        ):
            listeners_by_song[row["song"]].add(row["listener"])
    arcs = {
        arc
        for listeners in listeners_by_song.values()
        for pair in itertools.pairwise(sorted(listeners))
        for arc in (pair, pair[::-1])
    }
    return _propagate_labels(
        arcs, set().union(*listeners_by_song.values()), iterations=2, own_vote=1
    )


def community_detection(data_dir):
    weights = defaultdict(float)
    for src, dst, weight in _read_weighted_edges(data_dir):
        if src != dst and weight > 0:
            weights[src, dst] = weights[dst, src] = max(weights[src, dst], weight)
    state = {vertex: (vertex, 1.0) for vertex, _ in weights}
    for iteration in range(1, 31):
        messages = defaultdict(lambda: defaultdict(list))
        for (src, dst), weight in weights.items():
            messages[dst][state[src][0]].append(state[src][1] * weight)
        for vertex, scores_by_label in messages.items():
            max_total = max(map(sum, scores_by_label.values()))
            label = min(
                label
                for label, scores in scores_by_label.items()
                if max_total - sum(scores) <= 1e-9 * abs(max_total)
            )
            state[vertex] = label, max(scores_by_label[label]) - (
                0.5 / iteration if label != state[vertex][0] else 0
            )
    return [(vertex, label) for vertex, (label, _) in state.items()]


# One example of each triad type, given as directed edges between vertices a, b and c.
_TRIADS = {
    "003": "",
    "012": "ab",
    "102": "ab ba",
    "021D": "ab ac",
    "021U": "ba ca",
    "021C": "ab bc",
    "111D": "ab ba ca",
    "111U": "ab ba ac",
    "030T": "ab bc ac",
    "030C": "ab bc ca",
    "201": "ab ba ac ca",
    "120D": "ab ba ca cb",
    "120U": "ab ba ac bc",
    "120C": "ab ba ac cb",
    "210": "ab ba ac ca bc",
    "300": "ab ba ac ca bc cb",
}


def triadic_census(data_dir):
    pairs = list(itertools.permutations(range(3), 2))
    triad_by_bitmask = {
        sum(
            1 << pairs.index((vertex_order.index(src), vertex_order.index(dst)))
            for src, dst in example.split()
        ): triad
        for triad, example in _TRIADS.items()
        for vertex_order in itertools.permutations("abc")
    }
    arcs, vertices = _read_directed_graph(data_dir)
    adjacency = np.array(
        [[(src, dst) in arcs for dst in vertices] for src in vertices], np.uint8
    )
    counts = Counter(dict.fromkeys(_TRIADS, 0))
    for i in range(len(vertices)):
        outgoing = adjacency[i, :i]
        incoming = adjacency[:i, i]
        submatrix = adjacency[:i, :i]
        bits = [
            outgoing[:, None],
            outgoing[None, :],
            incoming[:, None],
            submatrix,
            incoming[None, :],
            submatrix.T,
        ]
        bitmasks = sum(bit << shift for shift, bit in enumerate(bits))[
            np.triu_indices(i, 1)
        ]
        for bitmask, count in enumerate(np.bincount(bitmasks)):
            counts[triad_by_bitmask[bitmask]] += int(count)
    return [
        (triad, int(triad[0]) + int(triad[1]), count) for triad, count in counts.items()
    ]


def _is_finite(*values):
    return all(value is not None and math.isfinite(value) for value in values)


def kmeans_clusters(data_dir):
    rows = sorted(
        read_table_rows(data_dir, "feature_points"), key=lambda row: row["point_id"]
    )
    points = np.array(
        [
            (row["pos_x"], row["pos_y"])
            for row in rows
            if _is_finite(row["pos_x"], row["pos_y"])
        ]
    )
    if not len(points):
        return []
    centroids = points[:4].copy()

    def assign_clusters():
        return np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)

    for _ in range(20):
        assignments = assign_clusters()
        for cluster in set(assignments):
            centroids[cluster] = points[assignments == cluster].mean(axis=0)
    return [
        (cluster + 1, *centroid, int((assign_clusters() == cluster).sum()))
        for cluster, centroid in enumerate(centroids.tolist())
    ]


def gaussian_class_scores(data_dir):
    rows = [
        row
        for row in read_table_rows(data_dir, "feature_points")
        if len(row["features"] or []) == 8 and _is_finite(*row["features"])
    ]
    models = {}
    for label in sorted({row["class_no"] for row in rows} - {None}):
        samples = np.array(
            [row["features"] for row in rows if row["class_no"] == label]
        )
        if (samples != samples[0]).any():
            covariance = np.cov(samples.T, bias=True)
            eigenvalues = np.linalg.eigvalsh(covariance)
            precision = np.linalg.pinv(covariance, rcond=1e-9, hermitian=True)
            models[label] = (
                samples.mean(axis=0),
                precision,
                np.log(eigenvalues[eigenvalues > 1e-9 * eigenvalues.max()]).sum(),
            )
    for row in rows:
        log_densities = {
            label: -float(
                8 * math.log(2 * math.pi)
                + log_det
                + (row["features"] - mean) @ precision @ (row["features"] - mean)
            )
            / 2
            for label, (mean, precision, log_det) in models.items()
        }
        predicted_label = max(log_densities, key=log_densities.get, default=None)
        yield row["point_id"], predicted_label, log_densities.get(predicted_label)
