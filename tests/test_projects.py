import random
from collections import Counter

from dawnpost.operators.projects import project_tree_rollup
from tests.support import create_input_df, collect_sorted_rows


def test_rollup_of_large_deep_tree_matches_stack_traversal(spark):
    choice = random.Random(2).choice
    indents = [
        3,
        2,
        *range(2, 120),
        *(choice(range(3, 9)) for _ in range(1300)),
        2,
        5,
        1,
        1,
    ]
    tasks = [(1, n, choice(range(len(indents)))) for n in range(500)]
    n_open = Counter(project for _, _, project in tasks)

    paths, path, n_subtree = [], [], Counter()
    for project, indent in enumerate(indents):
        path = [*(ancestor for ancestor in path if indents[ancestor] < indent), project]
        paths.append(path)
        n_subtree.update(dict.fromkeys(path, n_open[project]))
    expected = [
        (
            1,
            project,
            path[-2] if len(path) > 1 else None,
            path[0],
            len(path) - 1,
            " / ".join(map(str, path)),
            n_open[project],
            n_subtree[project],
        )
        for project, path in enumerate(paths)
    ]

    projects = [(1, n, str(n), n // 3, indent) for n, indent in enumerate(indents)]
    rollup_df = project_tree_rollup(
        create_input_df(spark, "projects", projects),
        create_input_df(spark, "tasks", tasks * 2),
    )
    assert collect_sorted_rows(rollup_df) == expected
