"""Column expressions for lenient string parsing, exact decimal arithmetic and UTC timestamps."""
