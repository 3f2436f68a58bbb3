"""Byte offsets of lines in files that Spark reads in many blocks."""

from __future__ import annotations

import random
import re

import pytest

from keyflow.session import run_dir


def offsets(content: bytes) -> list[tuple[int, str]]:
    """Offsets and lines by a plain walk through the bytes."""
    start, found = 0, []
    while start < len(content):
        end = re.compile(rb"\r\n|\r|\n|$(?![\r\n])").search(content, start)
        line = content[start : end.start()]
        found.append((start, (line.removeprefix(b"\xef\xbb\xbf") if start == 0 else line).decode()))
        start = end.end() if end.end() > end.start() else len(content)
    return found


def test_work_folders_of_one_session_do_not_nest(spark):
    assert len({len(run_dir(spark, "same")) for _ in range(50)}) == 1
