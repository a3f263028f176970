"""Per-block message handlers for the Louvain local moving phase.

Each sweep takes three exchanges: aggregate community volumes, send each node's community and its
volume to neighbouring blocks, and select the best moves. A node's weight is its volume.
"""

from collections.abc import Iterator
from decimal import Decimal

import numpy as np

from edgewarden.plans.blocks import LOCAL_ORIGIN, Block, Inbox, BlockMessage


def _partition_by_owner_block(labels: np.ndarray, block: Block) -> list[np.ndarray]:
    """Partition the indices of ``labels`` by the block that aggregates each community's volume."""
    n_blocks = len(block.outgoing.bounds) - 1
    owners = labels % n_blocks
    order = np.argsort(owners, kind="stable")
    return np.split(order, np.searchsorted(owners[order], np.arange(1, n_blocks)))


def _send_volumes(block: Block, communities: np.ndarray) -> Iterator[BlockMessage]:
    labels, inverse = np.unique(communities, return_inverse=True)
    volumes = np.bincount(inverse, block.weights)
    for owner, indices in enumerate(_partition_by_owner_block(labels, block)):
        if len(indices):
            yield BlockMessage(owner, (labels[indices], volumes[indices]))


def start_alone(block: Block, inbox: Inbox) -> Iterator[BlockMessage]:
    """Assign each node to a singleton community labelled with the hash of its id."""
    yield BlockMessage(LOCAL_ORIGIN, (block.hashes,))
    yield from _send_volumes(block, block.hashes)


def total_volumes(block: Block, inbox: Inbox) -> Iterator[BlockMessage]:
    """Sum the partial volumes per community and send the totals back to each sender."""
    yield BlockMessage(LOCAL_ORIGIN, inbox.pop(LOCAL_ORIGIN)[-1:])
    if inbox:
        labels, partial_volumes = zip(*inbox.values())
        _, inverse = np.unique(np.concatenate(labels), return_inverse=True)
        totals = np.bincount(inverse, np.concatenate(partial_volumes))[inverse]
        for sender, sender_totals in zip(
            inbox, np.split(totals, np.cumsum([*map(len, labels)]))
        ):
            yield BlockMessage(sender, (sender_totals,))


def announce(block: Block, inbox: Inbox) -> Iterator[BlockMessage]:
    """Send each node's community and its volume to the blocks of the node's neighbours."""
    (communities,) = inbox.pop(LOCAL_ORIGIN)
    labels, inverse = np.unique(communities, return_inverse=True)
    volumes = np.empty(len(labels))
    indices_by_owner = _partition_by_owner_block(labels, block)
    for owner, (totals,) in inbox.items():
        volumes[indices_by_owner[owner]] = totals
    volumes = volumes[inverse]
    yield BlockMessage(LOCAL_ORIGIN, (communities, volumes))
    for dst_block, indices in enumerate(block.outgoing.split(block.outgoing.places)):
        if len(indices):
            yield BlockMessage(dst_block, (communities[indices], volumes[indices]))


def _exact_sum(values: np.ndarray) -> Decimal:
    """Sum ``values``, each rounded to nine decimal places, independently of order or grouping."""
    frac_parts, int_parts = np.modf(values)
    return int(int_parts.sum()) + Decimal(int(np.rint(frac_parts * 1e9).sum())).scaleb(
        -9
    )


def choose(
    block: Block, inbox: Inbox, total: int, only_down: bool
) -> Iterator[BlockMessage]:
    """Move each node to the community with the highest modularity gain.

    Ties prefer the current community, then the smallest label. The block retains the old and new
    assignments and reports the modularity score of the old ones.
    """
    local_state = inbox.pop(LOCAL_ORIGIN)
    links = block.incoming
    current = local_state[0]
    nodes = np.arange(len(block.ids))
    all_labels, all_volumes = map(np.concatenate, zip(*inbox.values(), local_state))
    labels, inverse = np.unique(all_labels, return_inverse=True)
    volumes = np.empty(len(labels))
    current_idx = inverse[-len(nodes) :]
    volumes[inverse] = all_volumes
    pairs = np.append(links.places, nodes) * len(labels) + np.append(
        inverse[links.slots], current_idx
    )
    candidates, pair_inverse = np.unique(pairs, return_inverse=True)
    link_weights = np.bincount(
        pair_inverse[: len(links.weights)], links.weights, len(candidates)
    )
    node, community = np.divmod(candidates, len(labels))
    is_current = community == current_idx[node]
    volume = block.weights[node]
    gains = link_weights - volume * ((volumes[community] - is_current * volume) / total)
    max_gains = np.maximum.reduceat(gains, np.searchsorted(node, nodes))
    tied_idx = np.flatnonzero(gains == max_gains[node])
    min_tied_labels = labels[
        community[tied_idx[np.searchsorted(node[tied_idx], nodes)]]
    ]
    best = np.where(gains[is_current] == max_gains, current, min_tied_labels)
    updated = np.minimum(current, best) if only_down else best
    yield BlockMessage(LOCAL_ORIGIN, (current, updated), _exact_sum(gains[is_current]))
    yield from _send_volumes(block, updated)
