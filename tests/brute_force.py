"""A plain, load-by-load Python statement of the type-2 history rules.

Used only to check the set-based replay: every load is applied in turn to
an in-memory history, exactly as the rules read.
"""

from __future__ import annotations


def _desc_nulls_last(values):
    return tuple((v is not None, v) for v in values)


def _differs(a, b):
    return not (a == b or (a is None and b is None))


def apply_loads(loads, columns, keys, tracked, version_col=None, rule="default"):
    """loads: iterable of (load_ts, load_id, rows) with rows as dicts.

    Returns (history rows as dicts, per-load stats dict load_id -> counts).
    """
    history = []
    current = {}
    stats = {}
    order_cols = ([version_col] if version_col else []) + tracked
    for load_ts, load_id, rows in sorted(loads, key=lambda x: (x[0], x[1])):
        distinct = {tuple(r[c] for c in columns): r for r in rows}
        by_key = {}
        for r in distinct.values():
            by_key.setdefault(tuple(r[k] for k in keys), []).append(r)
        inserted = updated = 0
        for key, group in by_key.items():
            group = sorted(group, key=lambda r: _desc_nulls_last([r[c] for c in order_cols]),
                           reverse=True)
            winner, superseded = group[0], group[1:]
            cur = current.get(key)
            if cur is None:
                row = dict(winner, valid_from=load_ts, valid_to=None, is_current=True,
                           ingestion_timestamp=load_ts)
                history.append(row)
                current[key] = row
                for s in superseded:
                    history.append(dict(s, valid_from=load_ts, valid_to=load_ts, is_current=False,
                                        ingestion_timestamp=load_ts))
                inserted += 1 + len(superseded)
                continue
            if rule == "strict":
                changed = any(winner[c] is not None and cur[c] is not None and winner[c] != cur[c]
                              for c in tracked)
            else:
                content = any(_differs(winner[c], cur[c]) for c in tracked)
                newer = version_col is not None and winner[version_col] > cur[version_col]
                changed = content or newer
                if rule == "ignore_stale" and winner[version_col] < cur[version_col]:
                    changed = False
            if changed:
                cur["valid_to"] = load_ts
                cur["is_current"] = False
                row = dict(winner, valid_from=load_ts, valid_to=None, is_current=True,
                           ingestion_timestamp=load_ts)
                history.append(row)
                current[key] = row
                inserted += 1
                updated += 1
        stats[load_id] = {"records_processed": len(rows), "records_inserted": inserted,
                          "records_updated": updated}
    return history, stats


def rows_to_loads(rows, columns):
    """Group collected batch rows (with load_ts, load_id) into loads."""
    loads = {}
    for r in rows:
        d = r.asDict()
        loads.setdefault((d["load_ts"], d["load_id"]), []).append({c: d[c] for c in columns})
    return [(ts, lid, rs) for (ts, lid), rs in loads.items()]
