"""One-dimensional k-means (Lloyd, 1982) as SQL array expressions.

In one dimension, clusters are intervals bounded by the midpoints between adjacent centroids. The
algorithm is deterministic. Arguments and return values are SQL expression strings.
"""

ITERATIONS = 30
# Distances within this tolerance are tied, and ties go to the lower centroid.
TIE_TOLERANCE = 1e-9


def initial_centre_ranks(distinct_count: str, k: str) -> str:
    """Return evenly spaced, zero-based ranks of the initial centroids among the distinct values."""
    n_clusters = f"least({k}, {distinct_count})"
    rank = f"(2 * j + 1) * {distinct_count} DIV (2 * {n_clusters})"
    return f"transform(sequence(0L, {n_clusters} - 1), j -> {rank})"


def cluster_intervals(centroids: str) -> str:
    """Return each ``centre`` with its ``(low, high]`` interval. Centroids must be ascending."""

    def boundary(neighbour_index: str, default: str) -> str:
        midpoint = (
            f"(centre + get({centroids}, {neighbour_index}) + {TIE_TOLERANCE}) / 2"
        )
        return f"coalesce({midpoint}, double('{default}'))"

    bounds = f"{boundary('j - 1', '-inf')} AS low, {boundary('j + 1', 'inf')} AS high"
    return f"transform({centroids}, (centre, j) -> struct(centre AS centre, {bounds}))"


def holds(interval: str, value: str) -> str:
    """Return a predicate for whether an interval from `cluster_intervals` contains the value."""
    return f"{value} > {interval}.low AND {value} <= {interval}.high"


def cluster_lower_bounds(values: str, k: str) -> str:
    """Cluster an ascending array and return the minimum value of each non-empty cluster."""
    unique_values = f"array_distinct({values})"
    initial_centroids = f"transform({initial_centre_ranks(f'size({unique_values})', k)}, rank -> {unique_values}[int(rank)])"
    # The state holds the current and previous centroids, so updates are skipped after convergence.
    members = f"filter({values}, value -> {holds('span', 'value')})"
    clusters = f"transform({cluster_intervals('state[0]')}, span -> {members})"
    mean = "try_divide(aggregate(cluster, 0D, (total, value) -> total + value), size(cluster))"
    new_centroids = (
        f"zip_with({clusters}, state[0], (cluster, centre) -> coalesce({mean}, centre))"
    )
    return f"""aggregate(
        sequence(1, {ITERATIONS}),
        array({initial_centroids}, NULL),
        (state, step) -> if(state[0] <=> state[1], state, array({new_centroids}, state[0])),
        state -> array_compact(transform({clusters}, cluster -> get(cluster, 0)))
    )"""
