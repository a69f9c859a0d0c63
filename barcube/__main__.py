from barcube.cli import main

main()
