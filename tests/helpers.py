"""Small helpers for building test inputs."""

from __future__ import annotations

import os


def write_files(root: str, files: dict[str, list[str]]) -> str:
    """Write each relative path's lines (one per row, '\\n'-terminated) below ``root``."""
    for rel, lines in files.items():
        target = os.path.join(root, rel)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as out:
            out.write("".join(line + "\n" for line in lines))
    return root


def read_output(folder: str) -> list[str]:
    """Lines of the part files of a text output folder, in part-file order."""
    lines: list[str] = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                lines.extend(f.read().splitlines())
    return lines


def part_files(folder: str) -> list[str]:
    if not os.path.isdir(folder):
        return []
    return sorted(n for n in os.listdir(folder) if n.startswith("part-"))
