from barforge.cli import main

main()
