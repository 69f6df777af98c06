"""Reference implementation of entity resolution and fuzzy matching, using exhaustive search."""

import regex

from tests.brute_force import marts
from tests.brute_force.values import group_rows, get_scalar_texts


def find_connected_components(linked_sets) -> dict[str, set[str]]:
    components = {}
    for nodes in linked_sets:
        merged = set(nodes).union(*(components.get(node, ()) for node in nodes))
        components.update(dict.fromkeys(merged, merged))
    return components


def resolve_identities(raw_rows):
    records = (
        get_scalar_texts(
            item, f"{marts.FACILITY_ID_FIELDS} url google_map_url maps_url"
        )
        for item, _ in marts.extract_objects(raw_rows, "facilities")
    )
    groups = find_connected_components(set(aliases) - {""} for aliases in records)
    return [
        {"alias_id": alias, "canonical_id": min(group), "group_size": len(group)}
        for alias, group in groups.items()
    ]


def unify_reviews(raw_reviews, raw_facilities):
    canonical_ids = {
        row["alias_id"]: row["canonical_id"]
        for row in resolve_identities(raw_facilities)
    }
    reviews = marts.parse_reviews(raw_reviews)
    resolved = (
        row
        | {"canonical_id": canonical_ids.get(row["facility_id"], row["facility_id"])}
        for row in reviews
    )
    for versions in group_rows(resolved, "canonical_id review_id").values():
        yield max(versions, key=marts.recency) | {
            "alias_count": len({row["facility_id"] for row in versions})
        }


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def _normalize_name_and_address(row):
    fullwidth_to_ascii = {code: code - 0xFEE0 for code in range(0xFF01, 0xFF5F)}
    return [
        regex.sub(
            r"\p{White_Space}", "", (row[column] or "").translate(fullwidth_to_ascii)
        ).lower()
        for column in ("facility_name", "address")
    ]


def match_legacy_facilities(legacy_rows, facilities):
    normalized_by_id = {
        row["facility_id"]: _normalize_name_and_address(row) for row in facilities
    }
    for row in legacy_rows:
        if row["facility_id"] not in normalized_by_id:
            name, address = _normalize_name_and_address(row)
            candidates = [
                (
                    edit_distance(name, other[0]) + edit_distance(address, other[1]),
                    facility_id,
                )
                for facility_id, other in normalized_by_id.items()
                if (name == other[0] or address == other[1])
                and all([name, address, *other])
            ]
            distance, facility_id = min(
                (match for match in candidates if match[0] <= 2), default=(None, None)
            )
            yield row | {"matched_facility_id": facility_id, "edit_count": distance}
