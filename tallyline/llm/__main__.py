"""CLI entry point that also registers the LLM corpus jobs."""

import importlib

from tallyline.cli import main

importlib.import_module("tallyline.llm.jobs")
main()
