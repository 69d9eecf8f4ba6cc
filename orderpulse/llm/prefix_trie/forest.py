"""Build the compressed trie from the edges between sorted neighbours, using union-find in descending edge depth.

Once all edges at or below a given depth are merged, the components are the trie's nodes at that depth. Each merge
therefore creates or extends a branching node and closes the deeper nodes that become its children. Each task processes
one section of the ranks and leaves a component open if a deeper edge crosses the section boundary. These few open
components represent the section when it is merged with adjacent ones in the same way, until one section covers all ranks.
"""

import math
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.prefix_trie.neighbours import get_block_index
from orderpulse.llm.rows import materialize_table

# Number of consecutive ranks per section. A single task processes many sections.
CONVERSATIONS_PER_SECTION = 256

# Number of contracted sections merged at a time. Each contributes at most two components per depth.
FAN_IN = 256

# Sentinel depth for the edges before the first rank and after the last, and for the root's parent.
OUTSIDE = -1


class Component(NamedTuple):
    """A run of ``n_convs`` conversations starting at ``rank``, as the node at ``depth`` where they diverge or end.

    ``conv_id`` is the smallest id in the run, ``leaves_below`` excludes the node itself, and ``shared_tokens``
    is the token sum of the internal edges. The two ``edge`` fields describe the edge to the previous rank.
    """

    rank: int
    edge_depth: int
    edge_tokens: int
    depth: int
    conv_id: int
    n_convs: int
    n_children: int
    leaves_below: int
    shared_tokens: int

    def raised_to(self, depth: int) -> "Component":
        """Return the ancestor at ``depth``, with this component as its only child."""
        return self._replace(
            depth=depth, n_children=1, leaves_below=max(self.leaves_below, 1)
        )

    def joined_with(self, right: "Component") -> "Component":
        """Merge this component with the next into one node. Both must be at the depth of the edge between them."""
        return self._replace(
            conv_id=min(self.conv_id, right.conv_id),
            n_convs=self.n_convs + right.n_convs,
            n_children=self.n_children + right.n_children,
            leaves_below=self.leaves_below + right.leaves_below,
            shared_tokens=self.shared_tokens + right.shared_tokens + right.edge_tokens,
        )


# A row is a closed branch if ``parent_depth`` is set, and an open component otherwise.
_COLUMNS = (*Component._fields, "parent_depth")


def branches(neighbours_df: DataFrame, section_size: int, fan_in: int) -> DataFrame:
    """Build the compressed trie, with one :class:`Component` per node where conversations diverge or end.

    Each row also represents the chain of ancestors above it, up to but not including ``parent_depth``.
    """
    n_ranks = neighbours_df.count()

    def contract_section(table: pa.Table) -> pa.Table:
        sorted_table = table.select(Component._fields).sort_by("rank")
        contracted_rows = contract_components(
            [Component(*row) for row in zip(*sorted_table.to_pydict().values())],
            n_ranks,
        )
        return pa.table(
            [pa.array(column, pa.int64()) for column in zip(*contracted_rows)],
            names=_COLUMNS,
        )

    initial_counts = {
        "n_convs": 1,
        "n_children": 0,
        "leaves_below": 0,
        "shared_tokens": 0,
    }
    components_df = neighbours_df.withColumnRenamed("length", "depth").withColumns(
        {k: F.lit(v) for k, v in initial_counts.items()}
    )
    schema = ", ".join(f"{name} bigint" for name in _COLUMNS)
    closed_dfs = []
    while True:
        by_section = components_df.withColumn(
            "section", get_block_index(F.col("rank"), section_size)
        ).groupBy("section")
        contracted_df = materialize_table(
            by_section.applyInArrow(contract_section, schema), "forest"
        )
        closed_dfs.append(contracted_df.filter(F.col("parent_depth").isNotNull()))
        if section_size >= n_ranks:
            return reduce(DataFrame.unionByName, closed_dfs).drop(
                "edge_depth", "edge_tokens"
            )
        components_df = contracted_df.filter(F.col("parent_depth").isNull())
        section_size = section_size * fan_in


def contract_components(components: list[Component], n_ranks: int) -> list[tuple]:
    """Merge consecutive components as far as possible without looking at adjacent sections.

    Returns the newly closed branches, each with its parent's depth appended, and the open components, each
    with None appended. A component's representative is its first member, which keeps the incoming edge.
    """
    parents = list(range(len(components)))
    closed_branches = []
    # Depth of the deepest unmerged edge touching each component. It must be merged before any shallower edge.
    pending_depths = [OUTSIDE] * len(components)
    if components[0].rank > 1:
        pending_depths[0] = components[0].edge_depth
    if components[-1].rank + components[-1].n_convs <= n_ranks:
        pending_depths[-1] = math.inf

    def find(index: int) -> int:
        while parents[index] != index:
            parents[index] = index = parents[parents[index]]
        return index

    def lift_to_depth(component: Component, depth: int) -> Component:
        if component.depth == depth:
            return component
        closed_branches.append((*component, depth))
        return component.raised_to(depth)

    for right in sorted(
        range(1, len(components)), key=lambda index: -components[index].edge_depth
    ):
        left, depth = find(right - 1), components[right].edge_depth
        max_pending_depth = max(pending_depths[left], pending_depths[right])
        if max_pending_depth > depth:
            pending_depths[left], pending_depths[right] = max(
                pending_depths[left], depth
            ), max(pending_depths[right], depth)
        else:
            components[left] = lift_to_depth(components[left], depth).joined_with(
                lift_to_depth(components[right], depth)
            )
            parents[right], pending_depths[left] = left, max_pending_depth

    open_components = [
        component
        for index, component in enumerate(components)
        if parents[index] == index
    ]
    return closed_branches + [
        (*component, OUTSIDE if component.n_convs == n_ranks else None)
        for component in open_components
    ]
