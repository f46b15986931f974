"""Find, measure and remove duplicate records in entity tables with Apache Spark."""

from twinsift.entities import Entity
from twinsift.operators.search_methods import ModelSearch, TokenSearch
from twinsift.plans.full_run import FullRun
from twinsift.plans.index import search_index
from twinsift.plans.setup import append_keyless, setup
from twinsift.plans.vectors import detect_by_vectors
from twinsift.session import build_session
from twinsift.sources.target import Target

__all__ = [
    "Entity",
    "FullRun",
    "ModelSearch",
    "Target",
    "TokenSearch",
    "append_keyless",
    "build_session",
    "detect_by_vectors",
    "search_index",
    "setup",
]
