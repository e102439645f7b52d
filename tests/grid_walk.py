"""The stepping rule of ride paths, one cell at a time."""

from __future__ import annotations


def walk(ax: int, ay: int, bx: int, by: int, corrected: bool = False) -> list[int]:
    """Cells from the endpoint with the smaller x to the other; ``corrected`` takes one move per step."""
    (x0, y0), (x1, y1) = sorted([(ax, ay), (bx, by)], key=lambda point: point[0])
    slope = (y1 - y0) / ((x1 - x0) + 1e-8)
    x, y = x0, y0
    cells = [x + 250 * y]
    while x < x1 or y != y1:
        h = (x - x0 + 0.5) * slope + y0
        up = slope <= 0
        t, dy = (h + 0.5, -1) if up else (h - 0.5, 1)
        near = abs(t - y) < 0.05
        if near:
            x, y = x + 1, y + dy
        if not near or (up and not corrected):
            if (t > y) if up else (t < y):
                x += 1
            else:
                y += dy
        cells.append(x + 250 * y)
        assert len(cells) < 2000
    return cells
