"""Preparing a text corpus for language-model training.

Every operator takes and returns DataFrames and has a module of its own.
:mod:`recordflow.llm.queries` applies them to stored ``documents``, ``pages``
and ``benchmark`` tables with their production parameters. Nothing outside
this package imports it.
"""
