"""The cleaning, counting and parsing jobs over files that keep arriving."""
