"""Generic DataFrame transformations, independent of any specific dataset and of the store."""
