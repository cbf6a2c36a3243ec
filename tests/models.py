"""Plain sequential models the tests compare the Spark jobs with."""

from __future__ import annotations

from collections import defaultdict


def presence_model(reports, threshold=2, timeout_us=60_000_000):
    """Run the presence rules report by report.

    ``reports`` are (terminal_id, t_us, seq) tuples.  Returns
    ({seq: (upload_count, online)}, [(terminal, online_t, online_seq, offline_t)],
    {terminal: (pending_count, last_t, last_seq)}).
    """
    by_terminal = defaultdict(list)
    for tid, t, seq in reports:
        by_terminal[tid].append((t, seq))
    counts, sessions, pending = {}, [], {}
    for tid, rows in by_terminal.items():
        rows.sort()
        count, online, deadline, stored = 0, False, None, None
        for t, seq in rows:
            if online and t >= deadline:
                sessions.append((tid, stored[0], stored[1], deadline))
                online, count = False, 0
            count += 1
            if not online and count == threshold:
                online, stored = True, (t, seq)
            if online:
                deadline = t + timeout_us
            counts[seq] = (count, online)
        if online:
            sessions.append((tid, stored[0], stored[1], deadline))
        elif count:
            pending[tid] = (count, rows[-1][0], rows[-1][1])
    return counts, sessions, pending


def fence_row_valid(area_type, last_update_time, area_prop, area_data):
    """Validity of a fence row, decided with Python's json module."""
    import json

    if area_type is None or last_update_time is None or area_prop is None:
        return False
    if area_data is None or area_data.strip(" \t\r\n") == "":
        return True
    text = area_data.strip(" \t\r\n")
    try:
        points = json.loads(text)
    except ValueError:
        return False
    if not isinstance(points, list):
        return False
    limits = {"dataSn": 31, "longitude": 31, "latitude": 31, "radiusLength": 31, "dataStatus": 63}
    for point in points:
        if not isinstance(point, dict):
            return False
        for key, bits in limits.items():
            value = point.get(key)
            if value is None:
                continue
            if isinstance(value, bool) or not isinstance(value, int):
                return False
            if not -(1 << bits) <= value < (1 << bits):
                return False
    return True


def poll_snapshots(dump_rows, change_rows, dump_us, last_poll, step_us=60_000_000):
    """Active fence ids at every poll k = 0..last_poll, by replaying changes in order."""
    table = {r["area_id"]: r for r in dump_rows}
    seen = set()
    changes = []
    for c in change_rows:
        if c["change_id"] in seen:
            continue
        seen.add(c["change_id"])
        changes.append(c)
    changes.sort(key=lambda c: (c["changed_at"], c["change_id"]))
    snapshots = []
    i = 0
    for k in range(last_poll + 1):
        poll = dump_us + k * step_us
        while i < len(changes) and changes[i]["changed_at"] <= poll:
            c = changes[i]
            if c["op"] == "delete":
                table.pop(c["area_id"], None)
            else:
                table[c["area_id"]] = c
            i += 1
        snapshots.append({aid for aid, r in table.items() if r["del_flag"] == 0 and fence_row_valid(
            r["area_type"], r["last_update_time"], r["area_prop"], r["area_data"])})
    return snapshots
