from fundtrail.cli import main

main()
