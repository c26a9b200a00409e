"""Generic DataFrame operators, parameterised by column name.

Each is designed for skewed input, where a hot key or duplicated row makes up much of the data.
"""
