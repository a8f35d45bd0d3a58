from tallyline.cli import main

main()
