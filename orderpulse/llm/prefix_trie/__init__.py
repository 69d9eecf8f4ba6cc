"""Build a prefix trie of conversation turns and measure the tokens saved by sharing prefixes."""
