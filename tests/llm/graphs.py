"""Pure Python reference implementation of connected components."""


def reference_connected_components(edges) -> dict:
    """Map each node in `edges` to the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
