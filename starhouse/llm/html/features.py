"""Features for the DOM node classifier, vectorized over a whole forest."""

import numpy as np

from starhouse.llm.html.dom import CUES, Forest

_MISSING_VALUE = -1.0


def node_features(forest: Forest) -> np.ndarray:
    """Return the feature matrix, with one row per feature and one column per node."""
    parent = forest.parent
    is_leaf = forest.is_leaf()
    nodes = np.arange(len(forest.parent))
    root = np.flatnonzero(forest.depth == 0)[forest.pages()]
    has_cue = {name: forest.cues >> bit & 1 > 0 for bit, name in enumerate(CUES)}
    for name in ("article", "main"):
        has_cue[name] &= ~has_cue["clutter"]

    punct = [text.count(".") + text.count(",") if text else 0 for text in forest.texts]
    landmarks = [has_cue["title"], has_cue["article"], has_cue["main"]]
    counts = [
        forest.chars,
        forest.link_chars,
        punct,
        is_leaf,
        np.ones(len(nodes)),
        *landmarks,
    ]
    totals = forest.subtree_sums(np.column_stack(counts)).T
    chars, link_chars, punct, leaves, size, titles, articles, mains = totals
    non_link = np.maximum(chars - link_chars, 0)
    link_density = _safe_ratio(link_chars, chars)
    page_share = _safe_ratio(non_link, non_link[root])

    density = [
        chars,
        link_density,
        page_share,
        leaves,
        chars / size,
        _safe_ratio(punct, chars),
    ]
    structure = [
        is_leaf,
        forest.depth,
        (nodes - root) / size[root],
        titles,
        articles,
        mains,
    ]
    page_stats = [titles[root], articles[root], mains[root]]
    # Wrappers that add no text carry no signal, so use the outermost one as the node's position.
    outermost = _nearest_flagged_ancestor(
        parent, (chars[parent] > chars) | (forest.depth <= 1)
    )
    container = parent[outermost]
    ancestor_stats = [
        values[ancestor]
        for ancestor in (container, container[container])
        for values in (link_density, page_share, titles)
    ]
    element = np.where(is_leaf, parent, nodes)
    element_cues = [flags[element] for flags in has_cue.values()]

    # For the nearest enclosing region of each type, record its page share and whether it contains
    # the headline. A real sidebar has a small share; a wrapper named after one has nearly all.
    regions = {
        name: has_cue[name] for name in ("article", "main", "header", "form", "clutter")
    }
    regions["aside"] = (has_cue["form"] | has_cue["clutter"]) & (titles + mains == 0)
    regions |= {
        "headed": titles > 0,
        "body": _find_densest_containers(forest, container, non_link),
    }
    nearest = {
        name: _nearest_flagged_ancestor(parent, flags)
        for name, flags in regions.items()
    }
    context = [
        np.where(regions[name][idx], values, _MISSING_VALUE)
        for name, idx in nearest.items()
        for values in (
            page_share[idx],
            titles[idx],
            forest.depth[outermost] - forest.depth[idx],
        )
    ]
    context.append(
        np.sign(forest.depth[nearest["article"]] - forest.depth[nearest["clutter"]])
    )
    titles_before = np.cumsum(has_cue["title"])
    context.append(titles_before - titles_before[root])

    siblings = [
        _safe_ratio(non_link, non_link[parent]),
        *_sibling_statistics(forest, chars, link_density),
    ]
    features = [
        *density,
        *structure,
        *page_stats,
        *ancestor_stats,
        *element_cues,
        *context,
    ]
    return np.array(
        [*features, *(values[outermost] for values in siblings)], np.float32
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _nearest_flagged_ancestor(parent: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Return each node's nearest flagged ancestor (including itself), or its root if none."""
    nearest = np.where(flags, np.arange(len(parent)), parent)
    while (nearest[nearest] != nearest).any():
        nearest = nearest[nearest]
    return nearest


def _find_densest_containers(
    forest: Forest, container: np.ndarray, non_link: np.ndarray
) -> np.ndarray:
    """Flag the element of each page whose own paragraphs contain the most non-link text."""
    totals = np.bincount(container, non_link * forest.is_leaf(), len(non_link))
    return (
        totals
        == np.maximum.reduceat(totals, np.flatnonzero(forest.depth == 0))[
            forest.pages()
        ]
    )


def _sibling_statistics(forest: Forest, *metrics: np.ndarray) -> list[np.ndarray]:
    """Return sibling counts (total and with the same cues) and the adjacent siblings' metrics."""
    nodes = np.arange(len(forest.parent))
    group_ids = np.where(forest.depth == 0, len(nodes) + nodes, forest.parent)
    _, inverse, counts = np.unique(
        group_ids << len(CUES) | forest.cues, False, True, True
    )
    statistics = [np.bincount(group_ids)[group_ids], counts[inverse]]

    order = np.argsort(group_ids, kind="stable")
    same_group = group_ids[order[1:]] == group_ids[order[:-1]]
    prev_nodes = order[:-1][same_group]
    next_nodes = order[1:][same_group]
    for metric in metrics:
        for node, neighbour in ((next_nodes, prev_nodes), (prev_nodes, next_nodes)):
            values = np.full(len(nodes), _MISSING_VALUE)
            values[node] = metric[neighbour]
            statistics.append(values)
    return statistics
