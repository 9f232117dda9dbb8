"""NumPy reference implementations of the model's computations, one user or movie at a time."""

import math
from collections import defaultdict
from collections.abc import Collection, Iterable

import numpy as np

Vectors = dict[int, np.ndarray]
Rating = tuple[int, int, float]


def vectors(rows: Iterable[tuple]) -> Vectors:
    """Map each row's ID (first field) to its vector (last field)."""
    return {row[0]: np.array(row[-1]) for row in rows}


def solve(ratings: Iterable[Rating], fixed_factors: Vectors, reg: float) -> Vectors:
    """Solve a ridge regression for each `id`, given `(id, fixed_id, score)` ratings and the fixed factors."""
    grouped = defaultdict(list)
    for key, fixed_id, score in ratings:
        grouped[key].append((fixed_factors[fixed_id], score))
    factors = {}
    for key, rows in grouped.items():
        design, target = map(np.array, zip(*rows))
        factors[key] = np.linalg.solve(
            design.T @ design + reg * len(rows) * np.eye(design.shape[1]),
            design.T @ target,
        )
    return factors


def train_als(
    ratings: list[Rating], movies: Vectors, reg: float, iterations: int
) -> tuple[Vectors, Vectors, list[float]]:
    """Train ALS and return the user factors, movie factors and RMSE after each iteration."""
    rmse_history = []
    for _ in range(iterations):
        users = solve(ratings, movies, reg)
        movies = solve([(mid, uid, score) for uid, mid, score in ratings], users, reg)
        rmse_history.append(rmse(ratings, users, movies))
    return users, movies, rmse_history


def rmse(ratings: Iterable[Rating], users: Vectors, movies: Vectors) -> float:
    """Return the root mean squared error of the dot-product predictions."""
    return math.sqrt(
        np.mean(
            [(score - users[uid] @ movies[mid]) ** 2 for uid, mid, score in ratings]
        )
    )


def best_products(
    queries: Vectors,
    movies: Vectors,
    floor: float,
    depth: int,
    excluded: Collection = (),
) -> list[tuple]:
    """Return each query's top `depth` dot products above `floor` as `(id, rank, rid, r)` rows."""
    entries = []
    for key, query in queries.items():
        scores = [
            (round(query @ vector, 9), mid)
            for mid, vector in movies.items()
            if (key, mid) not in excluded
        ]
        top_k = sorted((-score, mid) for score, mid in scores if score > floor)[:depth]
        entries += [
            (key, rank, mid, -neg_score)
            for rank, (neg_score, mid) in enumerate(top_k, 1)
        ]
    return entries


def normalize_vectors(movies: Vectors) -> Vectors:
    """L2-normalize the vectors, dropping zero vectors."""
    return {
        mid: vector / np.linalg.norm(vector)
        for mid, vector in movies.items()
        if vector.any()
    }
