"""Raw feed definitions, readers and the bronze loader."""

from tarmac.sources.feeds import FEEDS, Feed, feed
from tarmac.sources.readers import read_feed, read_raw

__all__ = ["FEEDS", "Feed", "feed", "read_feed", "read_raw"]
