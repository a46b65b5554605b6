from civiclake.cli import main

main()
