"""Generic DataFrame operators for statistics, features, history and layout."""
