"""The `orderlake` command-line interface."""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence

from orderlake.cli.arguments import build_parser
from orderlake.serving.reads import KeyNotFound
from orderlake.session import build_session
from orderlake.sources.store import TableNotFound
