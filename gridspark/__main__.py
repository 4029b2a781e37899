from gridspark.jobs import main

main()
