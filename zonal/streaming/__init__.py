"""Live feeds: landed poll responses turned into histories and current views."""
